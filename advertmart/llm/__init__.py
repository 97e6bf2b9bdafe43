"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Most operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Every input row gets its own result, including duplicate rows and rows with a null or non-unique
  ``doc_id``. Null ids sort first.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When they are passed through, an output column overwrites
  an input column of the same name.
"""
