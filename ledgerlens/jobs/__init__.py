"""Jobs: each reads the tables in a data folder, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` first; tables are read as
``<data_dir>/<table>.parquet``.  Optional keyword parameters keep the
defaults of the service they model.
"""
