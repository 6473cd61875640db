"""Readers: operational tables, record frames (topics), CSV text, landed tables, JDBC."""
