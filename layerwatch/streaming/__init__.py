"""Structured Streaming jobs. Functions that take ``(spark, data_dir)`` replay stored tables through a job."""
