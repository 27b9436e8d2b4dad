SELECT c.name AS cause, count(p.procedure_id) AS procedures,
  min(p.spare_parts_cost_eur) AS min_cost, avg(p.spare_parts_cost_eur) AS mean_cost,
  max(p.spare_parts_cost_eur) AS max_cost, avg(p.effort_h) AS mean_effort
FROM (SELECT DISTINCT name FROM (
        SELECT *, row_number() OVER (PARTITION BY cause_id ORDER BY file_row_number DESC) AS rn
        FROM causes_ordered) WHERE rn = 1 AND name IS NOT NULL) c
LEFT JOIN procedures p ON p.mitigates_cause = c.name
GROUP BY c.name
