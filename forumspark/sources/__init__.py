"""Sources and sinks: Parquet tables, XML dump lines, ARFF, lexicon text, CSV reports."""
