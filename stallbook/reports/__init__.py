"""Read-only reports.

Each report consists of a DataFrame transformation, which accepts any input with the expected schema, and an
entry point ``(spark, data_dir)`` that reads its inputs from a directory.
"""
