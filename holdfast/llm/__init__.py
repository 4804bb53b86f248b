"""Corpus preprocessing for LLM training: filtering, deduplication, redaction, tokenization and sequence packing.

Operators take a DataFrame of documents with at least `doc_id` (bigint) and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- documents are keyed by (`doc_id`, `text`): rows that match on both are one document and get the same
  result, rows that share only an id are distinct documents, and null ids sort last;
- empty input produces empty output;
- extra columns are never read, regardless of name, and filters pass them through unchanged.
"""
