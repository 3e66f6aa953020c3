SELECT * FROM flows WHERE {{is_valid}}
