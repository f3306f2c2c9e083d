"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Filtering       ``url_filter``, ``quality``, ``toxicity``
Deduplication   ``simhash``, ``embedding_dedup``, ``suffix_dedup``, ``substring_dedup``
Training input  ``mixing``, ``packing``, ``token_store``
Reports         ``plans``: applies each operator to a directory of stored tables

Document operators accept any DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns
never affect a result. An operator that returns its input rows passes those columns through, except that a
result column replaces an input column of the same name.
"""
