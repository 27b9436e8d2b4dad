WITH tc AS (SELECT * FROM work_orders WHERE action = 'Tool Change'),
r AS (SELECT machine_id, ts, tool_wear FROM clean WHERE tool_wear IS NOT NULL),
b AS (SELECT tc.work_order_id, arg_max(r.tool_wear, r.ts) AS wear_before FROM tc JOIN r
      ON r.machine_id = tc.machine_id AND r.ts < tc.performed_at AND r.ts >= tc.performed_at - INTERVAL 7 DAY
      GROUP BY ALL),
a AS (SELECT tc.work_order_id, arg_min(r.tool_wear, r.ts) AS wear_after FROM tc JOIN r
      ON r.machine_id = tc.machine_id AND r.ts > tc.performed_at AND r.ts <= tc.performed_at + INTERVAL 7 DAY
      GROUP BY ALL)
SELECT tc.work_order_id, tc.machine_id, tc.performed_at, b.wear_before, a.wear_after,
  b.wear_before - a.wear_after AS drop
FROM tc LEFT JOIN b USING (work_order_id) LEFT JOIN a USING (work_order_id)
