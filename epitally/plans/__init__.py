"""Batch jobs.

Each module provides DataFrame transformations, plus entry points that take ``(spark, data_dir)``
and run one job on a directory of input tables. Where a job can be expressed in plain SQL, an
adjacent ``.sql`` file of the same name contains the reference query that the tests compare its
output against.
"""
