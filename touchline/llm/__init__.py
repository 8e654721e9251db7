"""Text preprocessing for language-model training: scoring, filtering, deduplication, mixing and sharding.

*Documents* are rows with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- null text is treated as an empty string, and text is never truncated;
- ids need not be unique, so rows with null or duplicate ids are processed like any other document;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of name, and operators that return documents pass them through unchanged.
"""
