"""beatstar: Spark jobs that turn a song catalog and a listening log into a star schema.

Sub-packages:

* ``sources``   - readers of the raw feeds (JSON trees or Parquet tables) and raw lines;
* ``functions`` - column expressions: UTC calendar parts, play keys, conversions;
* ``operators`` - DataFrame-to-DataFrame building blocks: dedup, matching, the lake and
  warehouse tables, staging, quality checks, listening analytics;
* ``sinks``     - dataset writers and warehouse table loaders;
* ``plans``     - end-to-end jobs (lake ETL, warehouse refresh, incremental loads);
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
