"""Text-corpus operators for preparing language-model training data.

Each module is one operator on a DataFrame of documents (``doc_id``,
``text`` and any further columns).  ``queries`` applies them to the
``documents`` table of a folder.
"""
