"""Text preprocessing for language model training: filtering, deduplication, search, mixing and tokenization.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; vector operators take one
with an integer ``vec_id``. Extra columns are safe regardless of their names: reporting operators ignore
them, and operators that return documents pass them through unchanged. Empty input produces empty
output. Nothing else in the library depends on this package.
"""
