WITH v AS (
  SELECT 'vibration_rms' AS sensor, vibration_rms AS value FROM clean
  UNION ALL SELECT 'coolant_flow', coolant_flow FROM clean
  UNION ALL SELECT 'spindle_temp', spindle_temp FROM clean)
SELECT sensor, unnest([0.1, 0.5, 0.9]) AS q,
  unnest(quantile_cont(value, [0.1, 0.5, 0.9])) AS cut
FROM v WHERE value IS NOT NULL GROUP BY sensor
