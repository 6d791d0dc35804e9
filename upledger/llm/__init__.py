"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and every input row is treated as a separate document;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Token ids are stored in a binary column of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.

Nothing else in the library imports this package.
"""
