"""Runnable jobs: each loads its input tables from a data folder and returns the result frame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` with the
established defaults (language ``es``, seed 42, fraction 0.01, minimum
edge weight 2, the Iberian bounding box).
"""
