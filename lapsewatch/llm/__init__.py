"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and preserve all others. Those
  that return only IDs and results ignore extra input columns, regardless of their names.
"""
