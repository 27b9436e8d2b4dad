SELECT machine_id, ts, spindle_temp,
  avg(spindle_temp) OVER w AS mean_temp_1h, count(*) OVER w AS n_1h
FROM clean
WINDOW w AS (PARTITION BY machine_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
