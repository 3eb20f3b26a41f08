"""Operators that prepare text corpora for language-model training.

Documents arrive as a DataFrame with ``doc_id``, ``text``, ``lang`` and ``source`` columns. Each
module holds one operator; ``queries`` applies them to a folder of stored tables. Nothing outside
this subpackage imports it.
"""
