"""Operators that turn a raw text corpus into training data for language models.

They work on three kinds of table: documents ``(doc_id, text)``, embeddings ``(vec_id, embedding)``
and web pages ``(page_id, url, html)``. An operator either adds columns to its input, overwriting
any with the same names, or returns a table with its own schema and ignores extra input columns.
Nothing else in the library depends on this package.
"""
