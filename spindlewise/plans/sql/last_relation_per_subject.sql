SELECT subj, pred, obj FROM (
  SELECT *, row_number() OVER (PARTITION BY subj ORDER BY file_row_number DESC) AS rn
  FROM relations_ordered) WHERE rn = 1
