SELECT * FROM relation_t
