"""Predefined queries over a dataset directory: functions from ``(spark, data_dir)`` to a DataFrame.

Datasets are read-only. A plan that runs a job uses its own copies of the tables, in a new
directory under ``spark.checkpoint.dir``, and returns the job's output. A plan that persists a
table, such as a history or quarantine table, writes it to the new directory ``store`` if provided.
"""
