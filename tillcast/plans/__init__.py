"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any topics or tables it writes go
to a scratch directory; to persist the output, call the job in :mod:`tillcast.batch` or
:mod:`tillcast.streaming` with your own paths. Queries that can be expressed in plain SQL have a
reference implementation of the same name in ``sql/``, and the tests compare the two.
"""
