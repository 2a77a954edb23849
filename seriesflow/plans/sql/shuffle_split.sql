SELECT series_id, label, split, seq_no FROM ({chart_split})
