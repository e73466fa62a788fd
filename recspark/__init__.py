"""recspark: recommendation-data jobs expressed as Spark DataFrame plans.

The package cleans user-item interaction logs, builds user, item and
sequence features, produces time-ordered training sets with reproducible
negative samples, retrieves and ranks candidates in batch, measures ranking
quality, analyses A/B experiments and monitors feature and prediction drift.

Layout:

* ``sources``   -- declared schemas, readers, stage writers, the feature store.
* ``functions`` -- column-expression helpers (hashing, statistics, arrays).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs that read raw tables from a folder.
* ``streaming`` -- Structured Streaming jobs over arriving logs.
"""

__version__ = "0.1.0"
