SELECT c.component_id, c.name, c.parent_component, m.parent_id,
  coalesce(m.parent_id, c.parent_component) AS parent_resolved, m.parent_id IS NOT NULL AS resolved
FROM (SELECT DISTINCT * FROM components) c
LEFT JOIN (SELECT name, min(component_id) AS parent_id FROM components WHERE name IS NOT NULL GROUP BY name) m
  ON m.name = c.parent_component
