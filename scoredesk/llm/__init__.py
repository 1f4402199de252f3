"""Operators that prepare a text corpus for language model training.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Rows are identified by ``row_key``, which combines the id with a hash of the text. Null ids
  therefore behave like any other id, rows with the same id but different text are evaluated
  independently, and identical rows get identical results.
* Operators that compute metrics return one row per input row and ignore unrelated columns.
  Operators that filter or rewrite preserve all input columns, regardless of name, unless the
  name matches a documented output column, in which case it is overwritten.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
