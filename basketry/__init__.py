"""basketry: retail sales, stock and customer analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  – shared column expressions (money rounding, calendars,
  statistics, keys) and distributed ordering helpers.
* ``sources``    – declared schemas for the landed tables, readers, payload
  flattening, bronze and landing writers, and the lake layout.
* ``operators``  – ``DataFrame -> DataFrame`` business transforms: order-line
  economics, reports, demand, product and customer features, inventory,
  quality checks, drift, models and the star schema.
* ``plans``      – query entry points ``f(spark, root)`` that read the landed
  tables under ``root`` and compose operators, plus the daily and weekly
  refresh jobs.
* ``streaming``  – Structured Streaming ingest and running aggregates.
"""

__version__ = "0.1.0"
