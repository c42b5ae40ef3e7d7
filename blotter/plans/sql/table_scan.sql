SELECT * FROM crimes
