"""wardstat: data quality and readmission analytics for hospital encounter extracts on Spark.

The package is organised by what a data team does with a raw extract:

- ``sources``    read and write tables (Parquet, CSV, JDBC, the stacked code lookup file)
- ``functions``  column expressions shared by every job (null tokens, integer parsing,
                 exact half-up rates, diagnosis groups, visit tiers)
- ``operators``  DataFrame-to-DataFrame steps: staging, cleaning, profiling, checks,
                 rates, audits and upserts
- ``modeling``   the exact split, feature layout, classifiers and evaluation metrics
- ``streaming``  Structured Streaming ingest and monitors
- ``plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
