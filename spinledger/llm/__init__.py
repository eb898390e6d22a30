"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Ids are integers. A *word* is a run of characters other than the space and U+0009 to U+000D.
- Texts are processed in full, regardless of length.
- Operators that add columns overwrite input columns with the same names and preserve all others.
  Operators that return a new table ignore any columns not specified in the call.
- Empty input produces an empty table with the usual output schema.
"""
