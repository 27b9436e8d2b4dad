WITH names AS (
  SELECT name FROM causes WHERE name IS NOT NULL
  UNION SELECT name FROM symptoms WHERE name IS NOT NULL
  UNION SELECT name FROM components WHERE name IS NOT NULL)
SELECT 'procedures' AS ref_table, 'mitigates_cause' AS ref_column, mitigates_cause AS value, count(*) AS rows
  FROM procedures WHERE mitigates_cause IS NOT NULL
   AND mitigates_cause NOT IN (SELECT name FROM causes WHERE name IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'components', 'parent_component', parent_component, count(*) FROM components
  WHERE parent_component IS NOT NULL
   AND parent_component NOT IN (SELECT name FROM components WHERE name IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'relations', 'subj', subj, count(*) FROM relations WHERE subj IS NOT NULL
   AND subj NOT IN (SELECT name FROM names) GROUP BY ALL
UNION ALL
SELECT 'relations', 'obj', obj, count(*) FROM relations WHERE obj IS NOT NULL
   AND obj NOT IN (SELECT name FROM names) GROUP BY ALL
