WITH RECURSIVE edges AS (
  SELECT DISTINCT name AS child, parent_component AS parent FROM components
  WHERE name IS NOT NULL AND parent_component IS NOT NULL),
walk(component, ancestor, depth) USING KEY (component, ancestor) AS (
  SELECT child, parent, 1 FROM edges
  UNION
  SELECT w.component, e.parent, w.depth + 1 FROM walk w JOIN edges e ON e.child = w.ancestor WHERE w.depth < 50),
raised AS (
  SELECT machine_id, ts, 'SY01' AS symptom_id FROM states WHERE vibration_state = 'high'
  UNION ALL SELECT machine_id, ts, 'SY02' FROM states WHERE coolant_state = 'low'
  UNION ALL SELECT machine_id, ts, 'SY03' FROM states WHERE temp_state = 'high'),
alerts AS (SELECT r.*, s.name AS symptom FROM raised r JOIN symptoms s USING (symptom_id))
SELECT DISTINCT a.machine_id, a.ts, a.symptom_id, x.subj AS cause, y.obj AS component
FROM alerts a
JOIN relations x ON x.pred = 'causesSymptom' AND x.obj = a.symptom
JOIN relations y ON y.pred = 'affects' AND y.subj = x.subj
JOIN walk w ON w.component = y.obj AND w.ancestor = 'CNC Mill ' || a.machine_id
