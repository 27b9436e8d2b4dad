SELECT machine_id, date_trunc('hour', ts) AS window_start, count(*) AS readings,
  count(*) FILTER (WHERE spindle_temp >= 80) AS high_readings, max(spindle_temp) AS max_temp
FROM clean
GROUP BY machine_id, date_trunc('hour', ts)
HAVING count(*) FILTER (WHERE spindle_temp >= 80) >= 1
