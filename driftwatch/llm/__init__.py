"""Operators for preparing text corpora: deduplication, filtering, mixing, tokenising, search.

Every operator takes and returns DataFrames. The functions in :mod:`driftwatch.llm.jobs`
apply them to the tables of one folder.
"""
