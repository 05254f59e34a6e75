"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns Spark DataFrames:
exact and near-duplicate removal, quality and language classifiers,
tokenisation, personal data, language-model scores, mixing of sources,
sharding, repair of conversations and searches among embeddings.  :mod:`pricetrends.llm.queries` applies them to a folder of tables.
"""
