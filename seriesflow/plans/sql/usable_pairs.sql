-- Pairs with current numbers and exactly 60 values.
SELECT * FROM ({pairs}) WHERE seq_no <= 99999999 AND len("values") = 60
