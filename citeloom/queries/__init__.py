"""Named queries: functions that take ``(spark, folder)`` and read a corpus (see ``Corpus``).

A *link* is a distinct pair of non-missing citing and cited ids, and a *paper* is an id with at
least one record. Duplicate rows do not affect results unless a query counts raw rows.
If a query has a SQL equivalent, it is defined alongside the query as ``NAME_SQL``.
"""
