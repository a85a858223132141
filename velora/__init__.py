"""velora: Spark-native analytics for venues, bike rides, city zones, film ratings and appliance reviews.

The package is organised by layer:

* ``velora.functions``  -- column expressions (distances, dayparts, genre tokens, split buckets,
  point-in-polygon tests) built from Spark's built-in functions so they stay inside whole-stage codegen.
* ``velora.sources``    -- declared schemas, readers (CSV by position, JSON Lines, GeoJSON) and writers.
* ``velora.operators``  -- DataFrame-in, DataFrame-out operators for each domain.
* ``velora.plans``      -- end-to-end jobs and the catalogue of named queries over a table folder.
* ``velora.streaming``  -- Structured Streaming jobs with checkpointed, restartable state.
"""

__version__ = "0.1.0"
