SELECT count(*) AS triples FROM graph
