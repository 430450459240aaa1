"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions and document any additional ones:

- A word is a sequence of characters other than ASCII whitespace. Null text is treated as empty, and text is never
  truncated.
- Operators that work across rows require ids. They drop rows with a null id and deduplicate by id
  (``rows.deduplicate_by_key``).
- Operators read only their documented columns, so extra columns are safe regardless of their names.
- Empty input produces an empty result with the usual schema.
- Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor requires recomputing at
  most one step.
"""
