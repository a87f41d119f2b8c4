"""Training data preparation for language models: deduplication, filtering, mixing, sharding and tokenization.

Documents have an integer ``doc_id`` and a ``text``; vectors have an integer ``vec_id`` and an ``embedding``.
Operators that add columns overwrite input columns with the same names and pass all others through, regardless of
name. Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
