"""Operators that prepare a text corpus for training language models.

All take a DataFrame with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator. Operators that add columns or filter rows pass them
  through, including nulls. A result column overwrites an input column of the same name.
- Every row gets its own result, including duplicate rows and rows with a null id. Operators that
  compare documents specify how such rows are ranked.
"""
