"""marquee: batch and streaming analytics for movie catalogs, ratings, tags and
wide-column cell tables, written as plain Spark DataFrame jobs.

Layout:

* ``functions`` - column expressions shared by the jobs (trimming, integer
  checks, calendar keys, token lists).
* ``sources``   - readers: raw catalog/rating/tag lines, JSON document
  collections, the tables of a data folder.
* ``operators`` - DataFrame -> DataFrame transformations (statistics, tags,
  genres, cells, text, validation, similarity, sketches, recommendations).
* ``sinks``     - stored tables: guarded overwrite, versioned tables, clustered
  copies, search-document export, the wide-column cell store.
* ``plans``     - whole jobs over a data folder, one function per job, each
  taking ``(spark, data_dir)`` and returning the job's result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
