SELECT * FROM procedure_t
