"""tessera: business analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas, readers and writers for the raw tables.
* ``functions`` -- column-level helpers (rounding, banding, p-values, text clean-up).
* ``operators`` -- reusable DataFrame -> DataFrame operators (cleaning, profiling,
  quantiles, correlation, statistical tests, running totals, warehouse loads).
* ``plans``     -- end-to-end analyses of each business domain built from the operators.
* ``streaming`` -- Structured Streaming jobs over message logs.
* ``jobs``      -- one entry point per report, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
