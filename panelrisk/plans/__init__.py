"""End-to-end jobs.

A job is a function ``(spark, data_dir, ...)`` that reads named tables from the data folder and returns a
DataFrame. Jobs that also write output take an ``output_dir``, which defaults to a new folder inside the
session's shared folder. If a job's result can be expressed in plain SQL, ``<job>.sql`` is stored next to its code.
"""
