SELECT machine_id, CAST(ts AS DATE) AS day, count(*) AS readings,
  avg(p_overheat) AS mean_p_overheat, max(p_overheat) AS max_p_overheat,
  count(*) FILTER (WHERE p_overheat >= 0.5) AS flagged
FROM sensor_post
GROUP BY machine_id, CAST(ts AS DATE)
