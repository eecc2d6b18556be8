"""rankloom: link ranking and link-graph analysis on Spark.

* ``rankloom.sources``: the links and titles files, whole-file folders, ranking text,
  and versioned tables for stored and streaming jobs.
* ``rankloom.operators``: graph operators, the PageRank loop (ideal and taxed modes),
  ranking positions, the crawl-feed merge and per-term volume records.
* ``rankloom.plans``: ready jobs over a data folder, ``(spark, folder) -> DataFrame``.
* ``rankloom.streaming``: the ingestion and merge jobs as Structured Streaming queries.
"""
