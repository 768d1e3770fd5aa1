"""Jobs that prepare text corpora for language-model training.

Every job takes a DataFrame of documents with at least the columns ``doc_id`` and ``text``
and ignores what else the table holds. ``queries`` has the ready-made jobs over the
``documents`` table of a data folder.
"""
