SELECT cause_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY cause_id ORDER BY file_row_number DESC) AS rn
  FROM causes_ordered) WHERE rn = 1
