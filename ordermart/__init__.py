"""ordermart: turn raw order-line exports into an analysis-ready sales mart on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), scalar
column expressions (``functions``), readers (``sources``), writers (``sinks``), whole
batch jobs (``plans``) and Structured Streaming jobs (``streaming``).  ``queries``
exposes every report and job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
