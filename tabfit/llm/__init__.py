"""Prepare text for training language models: filter, deduplicate, tokenise, pack, format and search.

Document operators read the ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result.
- Other columns pass through, but are overwritten if their name matches an output column.
- Operators that process each text independently return every row, including duplicates.
- Operators that compare documents treat rows with the same id as one document, using ``max(text)``.
  Rows with a null id cannot be referenced, so they are excluded from comparison and left unchanged.
"""
