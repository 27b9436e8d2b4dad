WITH RECURSIVE edges AS (
  SELECT DISTINCT name AS child, parent_component AS parent FROM components
  WHERE name IS NOT NULL AND parent_component IS NOT NULL),
walk(component, ancestor, depth) USING KEY (component, ancestor) AS (
  SELECT child, parent, 1 FROM edges
  UNION
  SELECT w.component, e.parent, w.depth + 1 FROM walk w JOIN edges e ON e.child = w.ancestor
  WHERE w.depth < 50),
pairs AS (SELECT component, ancestor, min(depth) AS depth FROM walk GROUP BY ALL)
SELECT p.component, p.ancestor, CAST(p.depth AS INTEGER) AS depth,
  EXISTS (SELECT 1 FROM pairs s WHERE s.component = p.component AND s.ancestor = p.component) AS on_cycle
FROM pairs p
