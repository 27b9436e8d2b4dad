WITH raised AS (
  SELECT machine_id, ts, 'SY01' AS symptom_id, 'vibration_state' AS state_column FROM states WHERE vibration_state = 'high'
  UNION ALL SELECT machine_id, ts, 'SY02', 'coolant_state' FROM states WHERE coolant_state = 'low'
  UNION ALL SELECT machine_id, ts, 'SY03', 'temp_state' FROM states WHERE temp_state = 'high')
SELECT r.machine_id, r.ts, r.symptom_id, s.name AS symptom, r.state_column
FROM raised r LEFT JOIN symptoms s USING (symptom_id)
