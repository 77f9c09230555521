"""Predefined batch jobs. Each takes a SparkSession and a landing directory and returns a DataFrame.

Jobs that write tables also accept ``out_dir``. It defaults to a new directory under the session's checkpoint directory,
which exists for the lifetime of the application. The ``sql`` directory contains equivalent queries in plain SQL.
"""
