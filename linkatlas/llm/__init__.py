"""Text corpus preparation for language model training: scoring, deduplication, tokenization and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and input text is never truncated.
- Every row is a document, even if its id is null or duplicated. Where order matters, rows are sorted by id with nulls
  last, and ties are broken by content. If two rows are identical, one is treated as a later duplicate of the other.
- Results with one row per document nest the full input row in a ``document`` struct. This avoids name collisions with
  result columns, and ``select("document.*")`` restores the input. Spark prunes the struct if it is unused.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
