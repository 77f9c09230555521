"""Corpus preparation for language model training: archiving, extraction, filtering, deduplication and tokenization.

Operators take DataFrames and read only the columns they name, so extra columns have no effect. Null text is treated as
an empty string, IDs may be null, and duplicate input rows produce duplicate output rows. ``queries`` applies the
operators to the tables in a directory.
"""
