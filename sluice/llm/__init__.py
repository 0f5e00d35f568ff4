"""Preparing text corpora for language-model training: quality rules, exact and near
duplicates, repeated lines and passages, licence notices, quality scores, source
mixing, sharding and packing into fixed windows.

Operators take and return DataFrames; :mod:`sluice.llm.jobs` applies each of them to
the ``documents`` table of a data folder."""
