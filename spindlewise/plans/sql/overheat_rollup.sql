SELECT CASE grouping(month, machine_id) WHEN 0 THEN 'machine_month' WHEN 1 THEN 'month' ELSE 'total' END AS level,
  machine_id, month, count(*) AS labelled, sum(overheat) AS overheats
FROM (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM labelled)
GROUP BY ROLLUP (month, machine_id)
