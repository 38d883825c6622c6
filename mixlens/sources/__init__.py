"""Readers for stored tables and the raw export-file parser."""
