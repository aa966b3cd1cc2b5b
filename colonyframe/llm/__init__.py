"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents (``doc_id``, ``text``) or web pages:

``quality``          scores documents by their nearest labelled neighbours
``lines``            removes lines that repeat, give or take a few edits
``near_duplicates``  groups documents that share most of their word shingles
``sentences``        removes passages that repeat across documents
``decontamination``  finds benchmark passages inside documents
``packing``          cuts documents into full training sequences
``sharding``         deals documents into shards of equal size
``fingerprints``     short fingerprints that show how much two texts share
``page_text``        extracts the main text of web pages
``url_filter``       judges URLs by rules and a trained model
``search``           ranks all documents for each of many short texts
``nearest``          exact nearest vectors by inner product
``resampling``       draws documents that resemble a target

``jobs`` applies them to a folder of Parquet tables. Null texts count as empty everywhere.
"""
