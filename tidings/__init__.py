"""tidings: news sentiment analytics on Spark.

Articles arrive from a news API feed, travel over a message topic, land in an
append-only archive and are turned into sentiment-labelled word features.
Every step is a Spark DataFrame transformation, so the same code runs on a
laptop and on a cluster.

Subpackages:

* ``functions`` - Column -> Column building blocks (text cleaning, time parsing, JSON).
* ``operators`` - DataFrame -> DataFrame steps (sentiment scoring, lemmas, features).
* ``sources``   - readers and writers with declared schemas (tables, archive, topic).
* ``plans``     - runnable batch jobs that take ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpointed restart.
"""

__version__ = "0.1.0"
