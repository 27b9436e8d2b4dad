SELECT e.effect AS symptom, e.cause, e.predicate, r.procedure AS best_procedure, r.cost AS best_cost
FROM effects e
LEFT JOIN (SELECT (CASE WHEN cause IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(cause, ' ', '_')), '%2F', '/') END) AS uri, arg_min(procedure, (cost IS NULL, cost, effort IS NULL, effort, risk IS NULL, risk, procedure)) AS procedure,
                  arg_min(cost, (cost IS NULL, cost, effort IS NULL, effort, risk IS NULL, risk, procedure)) AS cost
           FROM ranked WHERE rank = 1 GROUP BY 1) r ON r.uri = e.cause
WHERE e.effect_class = 'Symptom'
