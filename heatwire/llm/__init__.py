"""Operators that turn a text corpus into training data for language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and an empty input produces an empty result.
- Documents are ordered by ``doc_id`` with nulls last. Ties are broken by a hash of the text.
- Other columns are ignored or nested in a ``document`` struct to avoid name collisions.

Nothing else in the library imports this package.
"""
