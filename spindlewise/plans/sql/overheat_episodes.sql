WITH hot AS (
  SELECT machine_id, ts, spindle_temp,
    lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS prev FROM labelled WHERE overheat = 1),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY machine_id ORDER BY ts) AS episode FROM hot)
SELECT machine_id, min(ts) AS started, max(ts) AS ended, count(*) AS readings, max(spindle_temp) AS max_temp
FROM marked GROUP BY machine_id, episode
