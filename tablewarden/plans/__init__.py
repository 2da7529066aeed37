"""Hospital jobs over a dataset folder laid out as ``<data_dir>/<table>.parquet``.

Every public function taking ``(spark, data_dir)`` is a complete job that returns a DataFrame.
"""
