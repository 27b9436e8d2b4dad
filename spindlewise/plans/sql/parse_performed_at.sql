SELECT work_order_id, raw_performed_at AS raw, performed_at AS parsed,
  CASE WHEN coalesce(raw_performed_at, '') = '' THEN 'empty' WHEN performed_at IS NULL THEN 'format' END AS reason
FROM wo_parsed
