"""Spark jobs for cleaning, reporting on and modelling tabular data.

The package is a set of plain functions over Spark DataFrames:

* ``tessera.functions`` -- column expressions (text cleaning, calendar parsing, geometry text).
* ``tessera.operators`` -- reusable table operators (projections, aggregates, joins, ordering,
  ordered admission, models).
* ``tessera.sources`` -- readers and committed writers for tables, files and documents.
* ``tessera.plans`` -- the end-to-end jobs, one function per job taking ``(spark, root)``.
* ``tessera.streaming`` -- jobs that ingest tables as streams.
"""

__version__ = "0.2.0"
