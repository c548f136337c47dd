"""Readers that parse raw tables, API responses and files into dated observations."""
