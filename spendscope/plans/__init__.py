"""Batch jobs.  Each ``run_*`` function takes ``(spark, data_dir)``, reads the
named tables from ``data_dir`` and returns the job's result as a DataFrame;
the other functions take DataFrames and are the reusable building blocks."""
