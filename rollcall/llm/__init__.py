"""Operators that turn a text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by its id and text. Rows that match on both are treated as one document when counting
  or comparing documents; rows with different text are separate documents, even if their ids are equal or null.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
