"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; see ``corpus.Corpus`` for how
irregular rows are handled. Nothing else in the library depends on this package.
"""
