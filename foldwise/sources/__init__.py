"""Readers of the input tables, file layouts and class dictionaries."""
