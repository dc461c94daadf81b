"""Batch jobs and reports. Functions that take ``(spark, data_dir)`` run a job on a directory of tables."""
