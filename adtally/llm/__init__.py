"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Those that return documents preserve all
other columns, overwriting any that share a name with an output column. Nothing else in the library
depends on this package.
"""
