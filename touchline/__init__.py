"""touchline: feed-to-silver data jobs for soccer data on Apache Spark.

The package turns raw provider feeds into clean, joined tables:

* ``sources``    read raw tables, landed CSV folders and feed responses; write catalog tables.
* ``functions``  Column expressions: lenient parsing, name similarity, surrogate keys.
* ``operators``  reusable DataFrame operators: latest-version dedup, interval and as-of
                 joins, fuzzy record linkage, schema contracts, merges.
* ``plans``      the jobs themselves (ratings, matches, players, models), each a function
                 of DataFrames plus a thin runner taking ``(spark, source_dir)``.
* ``streaming``  restartable Structured Streaming versions of the ingest and upsert jobs.

Everything runs on the caller's SparkSession; nothing here starts a session.
"""

__version__ = "0.1.0"
