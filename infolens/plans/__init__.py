"""Batch jobs over the article dump and report queries over their results.

* ``corpus``      - staging, infobox counts, size statistics and distribution,
  creation timeline, label coverage, latest revisions
* ``entities``    - generic extraction of any infobox type's labelled fields
* ``cities``      - commune fields, the typed city table, listed ids, checks
* ``football``    - player table, nationality matching, per-country statistics
* ``films``       - film table and duration summaries
* ``skyscrapers`` - buildings with English country names and height statistics
* ``reports``     - top-n selections, shares, totals and searches on summaries
* ``sql``         - DuckDB statements of many results, used as test oracles
"""
