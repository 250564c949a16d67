"""tracelink: attribute user feedback on model output to inference traces with Spark.

The package is organised by layer:

* ``functions``  - Column expressions (keys, parsing, validation, fingerprints).
* ``operators``  - pure DataFrame -> DataFrame transforms (linking, relinking,
  throttling, storage merges, reports).
* ``sources``    - reading the input tables and the versioned stores that the
  jobs write (feedback table, trace index).
* ``plans``      - jobs: compositions of operators that read a table folder,
  optionally write results, and return a DataFrame.
* ``streaming``  - Structured Streaming jobs for the link, index, throttle
  and ingest jobs.
"""

__all__ = ["config", "schemas"]
