"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with one row per document. Operators with per-document output accept
``keep``, the names of the input columns to pass through. All other input columns are ignored,
regardless of name, and a result column replaces a passthrough column with the same name.
"""
