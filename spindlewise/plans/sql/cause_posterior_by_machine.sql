SELECT machine_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS overheats,
  avg(p_bearing) AS mean_p_bearing, avg(p_filter) AS mean_p_filter,
  count(*) FILTER (WHERE p_bearing >= p_filter) AS bearing_likelier,
  count(*) FILTER (WHERE p_bearing < p_filter) AS filter_likelier
FROM labelled_post
WHERE overheat = 1
GROUP BY machine_id, CAST(date_trunc('month', ts) AS DATE)
