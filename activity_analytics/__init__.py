"""Developer-activity analytics on Apache Spark.

The library turns hourly archives of public developer events (pushes, stars,
forks, comments, reviews, ...) into a typed, deduplicated event table and the
daily activity reports built from it.  Every job is a composition of DataFrame
operations, so Spark plans, partitions and shuffles the work:

* ``functions``  - column expressions (JSON access, labels, timestamps, names)
* ``operators``  - DataFrame -> DataFrame steps (parsing, trimming, staging,
  reports, quality checks, enrichment, estimates)
* ``sources``    - readers and writers (archives, lake folders, event tables)
* ``plans``      - jobs that read a folder of tables and return a result
* ``streaming``  - Structured Streaming versions of ingestion and counting
"""

from activity_analytics.session import prepare_session

__all__ = ["prepare_session"]
