"""Prepare text corpora for training language models.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare
documents. They return the input rows with result columns added. An input column with the same name
as a result column is overwritten, and all others pass through unchanged. No other part of the
library imports this package.
"""
