WITH long AS (
  SELECT unnest(['spindle_temp', 'ambient_temp', 'vibration_rms', 'coolant_flow', 'feed_rate', 'spindle_speed',
                 'load_pct', 'power_kw', 'tool_wear', 'reading_id']) AS column_name,
         unnest([spindle_temp, ambient_temp, vibration_rms, coolant_flow, feed_rate, spindle_speed,
                 load_pct, power_kw, tool_wear, CAST(reading_id AS DOUBLE)]) AS value
  FROM telemetry)
SELECT column_name, count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM (SELECT column_name, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value FROM long)
GROUP BY column_name
