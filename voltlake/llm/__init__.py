"""Corpus preparation for language-model training.

Every module holds one operator over a table of documents (or web pages):
finding repeated text, secrets, near copies, languages, leaked benchmark items
and unusual documents, and counting, packing and archiving what is kept.
``queries`` applies each operator to whole tables.

Nothing outside this package imports it.
"""
