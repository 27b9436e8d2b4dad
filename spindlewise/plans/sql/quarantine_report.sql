WITH rejected_readings AS (
  SELECT 'telemetry' AS table_name,
    CASE WHEN upper(trim(machine_id)) IS NULL OR upper(trim(machine_id)) = '' THEN 'empty machine_id'
         WHEN ts IS NULL THEN 'missing ts'
         WHEN ts < TIMESTAMP '2000-01-01 00:00:00' THEN 'ts before 2000'
         WHEN received_at IS NULL THEN 'missing received_at'
         WHEN ts > received_at THEN 'ts after received_at' END AS reason
  FROM telemetry
),
rejected_labels AS (
  SELECT 'overheat_labels' AS table_name,
    CASE WHEN upper(trim(machine_id)) IS NULL OR upper(trim(machine_id)) = '' THEN 'empty machine_id'
         WHEN ts IS NULL THEN 'missing ts'
         WHEN labelled_at IS NULL THEN 'missing labelled_at'
         WHEN overheat IS NULL OR trim(overheat) = '' THEN 'empty overheat'
         WHEN lower(trim(overheat)) NOT IN ('1', '1.0', 'true', 'yes', '0', '0.0', 'false', 'no')
           THEN 'unreadable overheat' END AS reason
  FROM overheat_labels
),
rejected_orders AS (
  SELECT 'maintenance_log' AS table_name,
    concat_ws(',',
      CASE WHEN machine_id IS NULL OR machine_id = '' THEN 'machine_id' END,
      CASE WHEN performed_at IS NULL THEN 'performed_at' END,
      CASE WHEN coalesce(raw_duration, '') <> '' AND duration IS NULL THEN 'duration' END,
      CASE WHEN coalesce(trim(raw_success), '') <> '' AND success IS NULL THEN 'success' END) AS reason
  FROM wo_checked
  WHERE unreadable
)
SELECT table_name, reason, count(*) AS rows
FROM (SELECT * FROM rejected_readings UNION ALL SELECT * FROM rejected_labels UNION ALL SELECT * FROM rejected_orders)
WHERE reason IS NOT NULL
GROUP BY table_name, reason
