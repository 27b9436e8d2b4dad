SELECT * FROM literal_t
