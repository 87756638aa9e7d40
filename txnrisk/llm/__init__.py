"""Text corpus preprocessing for language model training.

Operators take DataFrames with conventional column names (``doc_id`` and ``text``; ``page_id``,
``url`` and ``html``; ``vec_id``). Each reads only its documented columns and returns the id with
its own output columns, so extra input columns are ignored and cannot cause name collisions.

Nothing else in the library imports this package.
"""
