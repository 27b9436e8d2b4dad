SELECT * FROM effects
