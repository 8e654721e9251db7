SELECT * FROM logos
