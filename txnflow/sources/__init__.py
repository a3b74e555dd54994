"""Readers for the raw tables and the landed feed files."""
