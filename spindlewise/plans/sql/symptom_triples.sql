SELECT * FROM symptom_t
