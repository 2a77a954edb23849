SELECT split, seq_no, reason FROM (
  SELECT coalesce(f.split, l.split) AS split, coalesce(f.seq_no, l.seq_no) AS seq_no,
         CASE WHEN f.split IS NULL THEN 'no_features'
              WHEN l.split IS NULL THEN 'no_label'
              WHEN f."values" IS NULL OR len(f."values") <> 60 THEN 'bad_features'
              WHEN l.label IS NULL THEN 'bad_label'
              WHEN coalesce(f.seq_no, l.seq_no) >= 100000000 THEN 'leftover' END AS reason
  FROM ({numbered_features}) AS f FULL JOIN ({numbered_labels}) AS l USING (split, seq_no))
WHERE reason IS NOT NULL
