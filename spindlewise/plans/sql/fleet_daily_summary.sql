SELECT c.machine_id, CAST(c.ts AS DATE) AS day, count(*) AS readings,
  avg(spindle_temp) AS mean_temp, max(spindle_temp) AS max_temp, avg(vibration_rms) AS mean_vibration,
  min(coolant_flow) AS min_coolant, count(l.overheat) AS labelled, count(*) FILTER (WHERE l.overheat = 1) AS overheats
FROM clean c LEFT JOIN labels l USING (machine_id, ts) GROUP BY ALL
