"""Readers and writers: stored tables, upload text, topic, CSV and JDBC."""
