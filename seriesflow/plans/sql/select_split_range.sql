SELECT split, seq_no, label, "values" FROM ({pairs})
WHERE split = 'validate' AND seq_no BETWEEN 0 AND 99999999
