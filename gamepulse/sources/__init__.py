"""Readers for stored tables and parsers for landed JSON responses."""
