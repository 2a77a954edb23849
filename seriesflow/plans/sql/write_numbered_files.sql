SELECT split, seq_no, label, "values" FROM ({chart_split})
