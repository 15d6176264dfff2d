"""Botanical data jobs, composed from the operators.

Each topic is a package. Its modules work on DataFrames and warehouses; its ``queries`` module runs
them on the input tables of a data folder, as functions of ``(spark, data_dir)``. The ``.sql`` files
are single-node SQL reference implementations that the tests compare the jobs against.
"""
