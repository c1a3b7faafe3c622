"""Text corpus preparation for language-model training. Nothing else in Quayside depends on it.

A *document table* has an integer ``doc_id`` and a string ``text``. All operators handle edge cases
consistently, and each documents the effect on its own output:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with a null id cannot be referenced in the output and are dropped.
- Ties are broken by id, so results do not depend on row order, partitioning or task retries.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names.
"""
