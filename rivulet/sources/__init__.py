"""Readers and writers: declared table schemas, batch and stream readers, the
topic log, the key-value store dump, JDBC tables and text reports."""
