"""sluice: keyed analytics on sensor readings and text lines, written for Spark.

Every operator is a plain function from DataFrame to DataFrame (or a small dict
of DataFrames for operators with several outputs) that composes with
``DataFrame.transform``.  Keys, order columns, time columns and durations are
parameters.  Planning, execution, state and recovery are left to Spark.

Packages:

* ``sluice.functions``  - column expressions (tokenizing, strict parsing, formatting, time buckets)
* ``sluice.operators``  - table-wide operators (running aggregates, windows, joins, lateness, ...)
* ``sluice.sources``    - readers and writers (text files, generators, Kafka, JDBC, rolling files)
* ``sluice.streaming``  - Structured Streaming forms of the stateful operators
* ``sluice.plans``      - ready-made jobs over the sensor tables, each ``f(spark, data_dir)``
"""

__version__ = "0.1.0"
