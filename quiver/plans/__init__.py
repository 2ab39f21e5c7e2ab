"""End-to-end jobs. Each takes (spark, data_dir, **parameters) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.
"""
