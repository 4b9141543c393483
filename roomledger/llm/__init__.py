"""Operators that prepare text for training language models.

Deduplication, near-duplicate groups, secret scans, language identification,
quality rules, token counts and packing, chat formatting and benchmark
decontamination, each a function from DataFrames to DataFrames.
"""
