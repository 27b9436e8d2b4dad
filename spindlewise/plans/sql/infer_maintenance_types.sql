WITH long AS (
  SELECT unnest(['work_order_id', 'performed_at', 'machine_id', 'action', 'duration', 'success', 'technician', 'notes']) AS column_name,
         unnest([CAST(work_order_id AS VARCHAR), performed_at, machine_id, action, duration, success, technician, notes]) AS v
  FROM maintenance_log),
m AS (SELECT column_name, v, v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing FROM long)
SELECT column_name,
  CASE WHEN count(*) FILTER (WHERE NOT missing) = 0 THEN 'double'
       WHEN bool_and(regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (WHERE NOT missing) THEN 'bigint'
       WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) FILTER (WHERE NOT missing) THEN 'double'
       WHEN bool_and(v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) FILTER (WHERE NOT missing) THEN 'boolean'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE NOT missing) AS present, count(*) FILTER (WHERE missing) AS missing
FROM m GROUP BY column_name
