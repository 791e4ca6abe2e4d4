"""Preparation of training text: sharding, extraction, tokens, filters and deduplication.

Every operator takes a DataFrame and column names and returns a DataFrame. The
jobs over a folder of tables are in :mod:`gamepulse.llm.queries`.
"""
