SELECT * FROM component_t
