"""tablewright: DataFrame operators for group analytics, data cleaning and change auditing on Spark.

The package is organised by what the code does:

* ``sources``   - declared table schemas, typed CSV record parsing and loaders.
* ``functions`` - column expressions (exact decimal rounding, delimiter handling).
* ``operators`` - schema-independent ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the analyses and cleaning jobs built from the operators, each a
  function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the price-change feed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
