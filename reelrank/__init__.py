"""reelrank: recommendation and engagement analytics for a title catalog on Spark.

The package profiles and cleans a catalog, its viewers and their list
entries, builds feature vectors, trains and blends rating predictors,
serves per-viewer recommendations with a popular fallback and tracks
trending titles in event-time windows, all as DataFrame, Spark ML and
Structured Streaming jobs.

Layout:

* ``sources``   - declared-schema readers of the input tables and the stores
                  (typed tables, JSON answers, list store, model store).
* ``functions`` - column expressions shared by every job (id parsing, tags,
                  display-card fields, equal-width bins, correlation).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the named jobs: each takes ``(spark, tables_dir)`` and
                  returns a DataFrame.
* ``streaming`` - the trending stream and its snapshot format.
"""

__version__ = "0.1.0"
