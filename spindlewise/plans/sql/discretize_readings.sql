SELECT machine_id, ts, vibration_state, coolant_state, temp_state FROM states
