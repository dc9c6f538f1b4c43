"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` sorts last.
- Duplicate rows each produce their own result.
- Empty input produces empty output.
- Other columns may have any name. Operators that add columns overwrite those with the same name,
  and operators that filter rows return the selected rows unchanged.

Nothing else in the library depends on this package.
"""
