SELECT machine_id, ts, vibration_state, coolant_state, temp_state, p_overheat, p_overheat >= 0.5 AS flag
FROM sensor_post
