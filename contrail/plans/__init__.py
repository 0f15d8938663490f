"""Whole jobs: each reads a folder of tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Functions here take ``(spark, data_dir)``. Jobs that write tables put them in a fresh folder
under the session's work root (``spark.checkpoint.dir``).
"""
