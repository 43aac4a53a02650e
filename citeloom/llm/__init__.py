"""Operators that turn crawled documents into training data for language models.

They take a table with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Each row is a separate document. Repeated rows are treated like any other duplicates, and a null
  ``doc_id`` sorts last.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- An operator returns its input rows with its output columns added. These replace input
  columns of the same name; all other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.

A *word* is a run of characters other than ASCII whitespace, and a *span* is a zero-based,
half-open interval ``(start, end)``.

Nothing else in the library depends on this package.
"""
