"""Restartable batch jobs that write tables, logs and snapshots.

Each takes a SparkSession, a source and an output folder. Without an output folder, a job starts with
no prior state in a new folder under `spark.checkpoint.dir`.
"""
