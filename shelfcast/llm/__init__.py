"""Operators that prepare text for training language models.

Operators take a DataFrame with a string ``text`` column and, where documents need an identifier, an integer
``doc_id`` column. Unless documented otherwise:

- Each input row produces one output row, with the input columns plus those the operator adds. Duplicate rows
  are preserved and get identical results, and empty input produces empty output.
- An added column overwrites any input column of the same name. No other column is read or modified.
- Each text is processed whole. Task memory scales with the longest text, not with the partition size.
"""
