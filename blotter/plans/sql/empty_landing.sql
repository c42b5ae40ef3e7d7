SELECT * FROM crimes WHERE false
