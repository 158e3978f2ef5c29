"""Text corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and some also read ``source``
or ``lang``. Other columns are ignored regardless of their names, and filters pass them through unchanged.
"""
