"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- each input row produces one output row, even with duplicate rows or ids;
- when the smaller ``doc_id`` takes precedence, null ids sort last;
- an empty input produces an empty result with the usual schema;
- extra columns never affect a result, regardless of their names. Operators that return documents
  pass them through, overwriting one only if an output column has the same name.

The rest of the library does not depend on this package.
"""
