SELECT file_name, line_ordinal, "values" FROM ({corpus_series})
