"""Operators that prepare text for training language models.

Deduplication, tokenisation, packing, screening and exact vector search over document
tables. Each operator works on any DataFrame with an id and a text column; ``queries``
applies them to a folder of tables.
"""
