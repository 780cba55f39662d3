"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- Input rows and columns are preserved. An output column replaces any input column of the same
  name.
- Null text is treated as an empty string, and text is never truncated. Task memory scales with
  the longest single text, not with partition size.
- Duplicate rows each get a result, and empty input produces empty output.
"""
