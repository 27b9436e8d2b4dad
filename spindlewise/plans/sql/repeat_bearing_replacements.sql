WITH rb AS (SELECT * FROM work_orders WHERE action = 'Replace Bearing'),
pairs AS (
  SELECT a.machine_id, a.work_order_id, a.performed_at, a.success AS first_success,
    b.work_order_id AS next_work_order_id, b.performed_at AS next_performed_at,
    row_number() OVER (PARTITION BY a.work_order_id ORDER BY b.performed_at, b.work_order_id) AS rn
  FROM rb a JOIN rb b ON a.machine_id = b.machine_id AND b.performed_at > a.performed_at)
SELECT machine_id, work_order_id, performed_at, next_work_order_id, next_performed_at,
  (epoch_us(next_performed_at) - epoch_us(performed_at)) / 3.6e9 AS gap_hours, first_success
FROM pairs WHERE rn = 1 AND next_performed_at <= performed_at + INTERVAL 14 DAY
