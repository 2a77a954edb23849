-- Feature and label files of the same split and number, both readable.
SELECT f.split, f.seq_no, f."values", l.label
FROM ({numbered_features}) AS f JOIN ({numbered_labels}) AS l USING (split, seq_no)
WHERE f."values" IS NOT NULL AND l.label IS NOT NULL
