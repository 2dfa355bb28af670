"""roadlens: Spark jobs that prepare, enrich, merge and report road-incident records.

The package is organised by role:

* ``functions`` - column expressions (missing-text tests, day-first dates, times, name tidying).
* ``operators`` - DataFrame-to-DataFrame steps: cleaning, imputation, statistics, encoding,
  duplicates, batch merging and enrichment joins.
* ``sources``   - readers and writers: tables, raw delivery lines, stored population pages, CSV and JDBC.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)`` that reads the tables and
  returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the merge, ingest and report jobs.
"""

__version__ = "0.1.0"
