"""Operators that prepare text corpora for training language models.

*Documents* are rows with ``doc_id`` and ``text`` columns. These conventions apply to every operator
in this package; see each docstring for operator-specific behavior:

- Null text is treated as empty, and text is never truncated.
- A null id is treated like any other id. Rows with the same id and text are *duplicate rows* of one document.
- Empty input produces an empty result with the usual schema.
- Reports read only the columns they reference, so other columns cannot cause name collisions. Filters
  and text transformations preserve the input columns, regardless of their names.
"""
