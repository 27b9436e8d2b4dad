SELECT machine_id, ts, overheat, labelled_at FROM labels
