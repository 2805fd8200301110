"""Jobs: each reads the tables of a data folder and composes operators into one result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table (``tide_readings.parquet``, ``threshold_files.parquet`` and so on).
"""
