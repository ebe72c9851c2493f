"""Operators that prepare a text corpus for training: filtering, deduplication, mixing, tokenizing.

Documents are rows with an integer ``doc_id`` and a ``text``; embeddings are rows with an integer
``vec_id`` and an ``embedding``. Unless documented otherwise, null text is treated as empty, empty
input produces empty output, extra columns pass through, and an added column overwrites any
existing column of the same name.
"""
