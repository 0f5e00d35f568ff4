"""Ready-made jobs over the sensor tables, each ``f(spark, data_dir) -> DataFrame``.
Constants named ``*_SQL`` state the same results in DuckDB SQL for testing."""
