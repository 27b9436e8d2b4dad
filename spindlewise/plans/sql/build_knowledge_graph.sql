SELECT * FROM graph
