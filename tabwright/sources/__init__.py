"""Readers and writers for delivered text files, workbooks, delimited exports and stored tables."""
