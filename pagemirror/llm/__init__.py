"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with `doc_id` (bigint) and `text` columns and share these rules:

- Operators that score or classify documents return their input with result columns added. Other
  columns pass through unchanged, unless a result column with the same name overwrites them.
- Null text is treated as empty, and empty input produces empty output.
- Texts are never truncated, so a task's memory use is proportional to its longest text.
- Rows with the same `doc_id` and `text` count as one document and all get the same result.
- Operators that compare documents exclude rows with a null `doc_id` from the comparison. They scan
  their input more than once, so pass them a materialized table.
"""
