"""Preparation of large text corpora: search, de-duplication, filtering, scoring, archives, mixing and sharding.

Every operator takes DataFrames and returns a DataFrame; ``fuelstar.llm.jobs``
runs each one over a folder of tables.
"""
