"""Text preprocessing for language model training: filtering, deduplication and encoding.

All operators handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Every input row is a document. Duplicate rows, duplicate IDs and null IDs each produce a result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Any that share a name with an output column are replaced.

Nothing else in the library depends on this subpackage.
"""
