"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the stored tables
under ``data_dir`` and returns the job's result as a DataFrame."""
