"""Text operators for preparing language-model training data, on Spark DataFrames.

Each module holds one operator with its own parameters; ``jobs`` applies them
to whole tables. The tables are ``documents`` (doc_id, text, ...), ``pages``
(page_id, url, ...), ``labels`` and ``benchmark``.
"""
