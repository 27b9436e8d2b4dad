SELECT DISTINCT source, text, (CASE WHEN text IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(text, ' ', '_')), '%2F', '/') END) AS uri FROM (
  SELECT 'cause' AS source, name AS text FROM causes
  UNION ALL SELECT 'symptom', name FROM symptoms
  UNION ALL SELECT 'component', name FROM components
  UNION ALL SELECT 'parent', parent_component FROM components
  UNION ALL SELECT 'procedure', name FROM procedures
  UNION ALL SELECT 'mitigates', mitigates_cause FROM procedures)
