SELECT split, seq_no, min(seq_no) OVER w AS first_seq_no, count(*) OVER w AS copies, modified_at
FROM ({numbered_features}) WHERE "values" IS NOT NULL
WINDOW w AS (PARTITION BY split, "values")
QUALIFY count(*) OVER w > 1
