SELECT vibration_state, coolant_state, CAST(overheat AS VARCHAR) AS overheat, temp_state,
  count(*) AS readings
FROM labelled_states GROUP BY ALL
