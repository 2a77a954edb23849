SELECT file_name, line_ordinal, label, "values", split, seq_no FROM ({corpus_split})
