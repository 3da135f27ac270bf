"""Prepare text for training language models: filter, deduplicate, pseudonymise, encode and pack.

Operators take a DataFrame with at least `doc_id` and `text`. Neither has to be unique or non-null.
Unless documented otherwise, an operator returns one row per input row, including duplicates, and
no rows for empty input. It treats null text as empty, never truncates the text it reads, and passes
other columns through, overwriting any that share a name with its output columns.
"""
