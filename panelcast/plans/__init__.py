"""End-to-end jobs over a data folder of parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame; jobs that deliver files
also write them under the session's shared work folder.
"""
