"""Whole jobs over a data folder: each function takes ``(spark, data_dir)``,
reads the folder's tables, and returns the job's result as a DataFrame.
Jobs that store results write under the session's shared store root."""
