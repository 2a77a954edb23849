SELECT split, seq_no, label FROM ({numbered_labels})
