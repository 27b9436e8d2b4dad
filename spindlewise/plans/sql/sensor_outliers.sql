WITH st AS (
  SELECT machine_id, avg(spindle_temp) AS mt, stddev_samp(spindle_temp) AS st,
    avg(vibration_rms) AS mv, stddev_samp(vibration_rms) AS sv FROM clean GROUP BY machine_id),
long AS (
  SELECT c.machine_id, c.ts, 'spindle_temp' AS sensor, c.spindle_temp AS value, mt AS mean, st AS std
  FROM clean c JOIN st USING (machine_id)
  UNION ALL
  SELECT c.machine_id, c.ts, 'vibration_rms', c.vibration_rms, mv, sv FROM clean c JOIN st USING (machine_id))
SELECT *, (value - mean) / std AS z FROM long
WHERE value IS NOT NULL AND std IS NOT NULL AND std > 0 AND abs(value - mean) > 4 * std
