"""trellis: clustering, regression and trending-topic analysis on Apache Spark.

Every job is a DataFrame plan. Row-level work (parsing text, scaling,
assigning points, counting hashtags) runs on the executors; only small
summaries (dataset headers, k-means centres, regression moments and
weights) ever reach the Spark driver.

Subpackages:

- ``functions``: reusable column expressions (hashtag tokens, word sets,
  number grammar, time buckets, seeded draws, vector arithmetic).
- ``sources``: table readers, text-file scans, point and dataset parsers,
  the status stream source.
- ``operators``: DataFrame-in, DataFrame-out building blocks (k-means,
  gradient-descent least squares, scaling, loan scoring, evaluation,
  hashtag analytics, keyword matching, arrival statistics).
- ``sinks``: CSV export and text-file compaction.
- ``plans``: end-to-end jobs and the named reports that read a folder of
  tables.
- ``streaming``: Structured Streaming jobs (trending hashtags, previews,
  redelivery removal, raw post stream).
"""

__version__ = "0.1.0"
