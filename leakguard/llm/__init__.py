"""Preparation of text corpora for language-model training, as Spark jobs.

Extraction, filtering, de-duplication, mixing, sharding and packing of a
table of documents (``doc_id, text, lang, source, n_chars``) or of web pages
(``page_id, url, html``).  Each module holds one operator with a general
interface; ``queries`` applies them to whole tables.
"""
