SELECT split, seq_no AS line_ordinal, "values" FROM ({chart_split})
