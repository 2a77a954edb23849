SELECT split, seq_no, "values", modified_at FROM ({numbered_features})
