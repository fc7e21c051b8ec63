"""Operators that prepare text corpora for training language models.

Each takes a DataFrame with `doc_id` (integer) and `text` columns. Input columns are selected before
new ones are added, so extra columns cannot cause name collisions. Null text is treated as an empty
string. Nothing else in labtrail depends on this package.
"""
