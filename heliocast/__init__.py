"""Day-ahead solar generation forecasting on Spark.

The package turns raw weather-provider responses and meter readings into
hourly training and scoring sets, fits bagged boosted-tree models with MLlib
and bounds their predictions by each site's historical peaks and installed
capacity.  Everything is expressed with DataFrames so that Spark plans,
partitions and shuffles the work.

Layout:

* ``functions``  – Column -> Column helpers (codes, rounding, bounds).
* ``operators``  – DataFrame -> DataFrame building blocks (dedupe, rollups,
  joins, interpolation, alias resolution, model fitting).
* ``sources``    – table readers, payload decoding and append-only sinks.
* ``plans``      – the jobs a data team runs, one function per report.
* ``streaming``  – the continuous variants of ingest and meter rollup.
"""

__version__ = "0.1.0"
