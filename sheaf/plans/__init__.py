"""End-to-end jobs over the churn, digit, sweep, trial and price tables.

Each public job takes ``(spark, data_dir)``, where ``data_dir`` is a folder of
Parquet tables, and returns a DataFrame. Jobs that the workflow needs to
persist also take an output folder.
"""
