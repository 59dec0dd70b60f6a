"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Null text
is treated as empty, text is never truncated, and empty input produces empty output. Reporting
operators return ``doc_id`` plus their own columns; filtering operators return the input columns
unchanged. In both cases, additional input columns may have any name.
"""
