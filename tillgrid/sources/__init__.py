"""Readers for the stored tables, the raw line feeds and headerless text files."""
