WITH long AS (
  SELECT unnest(['performed_at', 'machine_id', 'action', 'duration', 'success', 'technician', 'notes']) AS column_name,
         unnest([performed_at, machine_id, action, duration, success, technician, notes]) AS value
  FROM maintenance_log),
f AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
cols AS (SELECT unnest(['performed_at', 'machine_id', 'action', 'duration', 'success', 'technician', 'notes']) AS column_name)
SELECT cols.column_name, coalesce(sum(n), 0) AS count, count(value) AS unique,
  arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM cols LEFT JOIN f USING (column_name) GROUP BY cols.column_name
