SELECT split, seq_no, series_id, label, "values" FROM ({chart_split})
