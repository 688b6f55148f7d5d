"""Batch jobs that write output. Each is idempotent and safe to rerun after an interruption.

Most take ``(spark, data_dir, output_dir=None)``. Without ``output_dir`` they do a dry run that writes to a new
directory under ``spark.checkpoint.dir``.
"""
