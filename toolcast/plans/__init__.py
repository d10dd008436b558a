"""Batch jobs.

Most modules have two layers: DataFrame transformations, and entry points that
take `(spark, data_dir)`, read the input tables, and write or return the result.
"""
