SELECT split, seq_no, "values", label FROM ({pairs})
