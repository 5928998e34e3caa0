"""Readers: message topics, catalog exports, relational databases and text files."""
