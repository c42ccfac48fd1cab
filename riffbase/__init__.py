"""riffbase: a Spark-native catalogue of metal bands, their albums, tracks and
audio features, built from landed wiki list pages and catalogue API answers.

Layers:

* ``sources``: fixed-schema reads and idempotent writes of the Parquet tables
* ``functions``: column expressions (labels, date completion, name cleaning)
* ``operators``: reusable DataFrame operators (keep-first, global numbering,
  batching, kernel densities, HTML elements, answer flattening)
* ``plans``: the scrape, ingest, catalogue and report jobs
* ``streaming``: incremental versions of two jobs over arriving rows
* ``jobs``: every job as a function of ``(spark, folder)``
"""
