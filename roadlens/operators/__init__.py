"""DataFrame-to-DataFrame steps. Each takes column names as arguments and works with
``DataFrame.transform``; fitted statistics are computed with Spark aggregates."""
