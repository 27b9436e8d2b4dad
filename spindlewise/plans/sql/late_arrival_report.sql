SELECT machine_id, CAST(ts AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM (SELECT DISTINCT ON (reading_id) * FROM good_readings) GROUP BY ALL
