"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with `doc_id` (bigint) and `text` (string). Null text is treated as
empty, other columns are never read, and empty input produces an empty result. Nothing in the
warehouse depends on this package.
"""
