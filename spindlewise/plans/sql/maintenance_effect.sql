WITH s AS (
  SELECT w.work_order_id, w.machine_id, w.action, x.sensor,
    count(x.value) FILTER (WHERE x.ts < w.performed_at) AS n_before,
    avg(x.value) FILTER (WHERE x.ts < w.performed_at) AS mean_before,
    count(x.value) FILTER (WHERE x.ts > w.performed_at) AS n_after,
    avg(x.value) FILTER (WHERE x.ts > w.performed_at) AS mean_after
  FROM work_orders w
  CROSS JOIN (SELECT unnest(['spindle_temp', 'vibration_rms', 'coolant_flow', 'power_kw']) AS sensor) names
  LEFT JOIN (
    SELECT machine_id, ts, 'spindle_temp' AS sensor, spindle_temp AS value FROM clean
    UNION ALL SELECT machine_id, ts, 'vibration_rms', vibration_rms FROM clean
    UNION ALL SELECT machine_id, ts, 'coolant_flow', coolant_flow FROM clean
    UNION ALL SELECT machine_id, ts, 'power_kw', power_kw FROM clean) x
    ON x.machine_id = w.machine_id AND x.sensor = names.sensor
   AND x.ts >= w.performed_at - INTERVAL 72 HOUR AND x.ts <= w.performed_at + INTERVAL 72 HOUR
   AND x.ts <> w.performed_at
  GROUP BY ALL)
SELECT work_order_id, machine_id, action, sensor, n_before, mean_before, n_after, mean_after,
  mean_after - mean_before AS change FROM s
