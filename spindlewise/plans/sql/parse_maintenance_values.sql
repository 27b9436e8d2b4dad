SELECT work_order_id, duration,
  NOT (coalesce(raw_duration, '') <> '' AND duration IS NULL) AS duration_ok,
  success AS success_strict,
  coalesce(length(raw_success) > 0, false) AS success_nonempty
FROM wo_parsed
