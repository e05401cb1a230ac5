"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

*Documents* are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each row is evaluated on its own text.
- Other columns pass through regardless of name, except that an output column overwrites one with the same name.
- An empty input DataFrame produces an empty output DataFrame.
"""
