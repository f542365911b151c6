"""infolens: Spark jobs over an encyclopedia dump and its recent-change feed.

Batch jobs turn nested article records into typed entity tables (communes,
footballers, films, skyscrapers), normalise free-text attributes, match messy
names to a country reference, and compute corpus statistics and report
queries. Streaming jobs type the change feed, set bad messages aside and count
edits in event-time windows.

Every transform takes and returns DataFrames; nothing is collected to the
driver. Modules:

* ``sources``   - readers and writers (article dump, CSV tables, change feed)
* ``functions`` - column expressions (infobox lookups, text normalisation)
* ``operators`` - reusable relational building blocks (checked broadcast,
  fuzzy matching, duration summaries)
* ``plans``     - the batch jobs and report queries
* ``streaming`` - change-feed parsing and windowed counts
* ``jobs``      - entry points that read a folder of tables and run one job
* ``cli``       - ``python -m infolens`` to write job results and run feed jobs
"""

__all__ = ["session", "schemas", "jobs"]
