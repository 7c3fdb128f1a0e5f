"""Readers for the landed tables and exported files."""
