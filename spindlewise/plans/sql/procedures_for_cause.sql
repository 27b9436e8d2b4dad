SELECT * FROM pfc
