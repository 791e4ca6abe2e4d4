"""Cleaning, staging, core tables, dashboard marts and reports as DataFrame plans."""
