"""Readers and writers: the raw tables, vendor CSV files, workbooks and report sinks."""
