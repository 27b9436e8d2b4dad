SELECT action, count(*) AS actions, avg(CASE WHEN success THEN 1.0 WHEN NOT success THEN 0.0 END) AS success_rate,
  avg(duration) AS mean_duration, count(DISTINCT machine_id) AS machines
FROM work_orders GROUP BY action
