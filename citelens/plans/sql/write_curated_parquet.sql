SELECT * FROM works
