SELECT * FROM cause_t
