"""Readers for the input tables, the landing folders and the file layouts."""
