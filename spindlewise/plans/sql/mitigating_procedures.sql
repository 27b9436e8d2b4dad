SELECT * FROM procedures WHERE mitigates_cause IS NOT NULL
