SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS labelled, sum(overheat) AS overheats,
  sum(overheat) / count(*) AS rate, avg(ambient_temp) AS mean_ambient
FROM labelled GROUP BY ALL
