"""Text preprocessing for language model training: scoring, filtering, deduplication and packing.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise,
null text is treated as an empty string, ``doc_id`` may be null or duplicated, rows are processed
independently, and empty input produces an empty result. Any other columns, regardless of name, are
omitted from reports and pass through filters unchanged.
"""
