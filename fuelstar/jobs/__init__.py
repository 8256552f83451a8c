"""Runnable jobs: each takes ``(spark, base_dir)``, reads its input tables from the
folder ``base_dir`` (``<name>.parquet`` per table) and returns a DataFrame.

Jobs that store tables write them below the session's warehouse folder (see
``fuelstar.sinks``), in a folder per input folder and job.
"""
