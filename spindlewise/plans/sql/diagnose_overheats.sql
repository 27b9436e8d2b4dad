WITH d AS (
  SELECT machine_id, ts,
    CASE WHEN p_bearing >= p_filter THEN 'BearingWear' ELSE 'CloggedFilter' END AS cause,
    CASE WHEN p_bearing >= p_filter THEN p_bearing ELSE p_filter END AS probability
  FROM labelled_post WHERE overheat = 1),
best AS (
  SELECT mitigates_cause AS cause,
    arg_min(procedure_id, (spare_parts_cost_eur IS NULL, spare_parts_cost_eur, effort_h IS NULL, effort_h, risk_rating IS NULL, risk_rating, procedure_id)) AS procedure,
    arg_min(name, (spare_parts_cost_eur IS NULL, spare_parts_cost_eur, effort_h IS NULL, effort_h, risk_rating IS NULL, risk_rating, procedure_id)) AS procedure_name,
    arg_min(spare_parts_cost_eur, (spare_parts_cost_eur IS NULL, spare_parts_cost_eur, effort_h IS NULL, effort_h, risk_rating IS NULL, risk_rating, procedure_id)) AS cost
  FROM procedures WHERE mitigates_cause IN ('BearingWear', 'CloggedFilter') GROUP BY 1)
SELECT d.machine_id, d.ts, d.cause, d.probability, b.procedure, b.procedure_name, b.cost
FROM d LEFT JOIN best b USING (cause)
