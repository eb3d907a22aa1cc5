"""Preparing a text corpus for language-model training: filter, deduplicate, count, mix, archive.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, or of web pages, and
return its rows with result columns added. They all handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* IDs may be null or duplicated. Every input row is evaluated and produces one output row.
* Other columns pass through regardless of name, but a result column replaces one of the same name.
* Empty input produces an empty DataFrame with the usual schema.

Each operator's docstring describes how it handles these cases and ties.
"""
