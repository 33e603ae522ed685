"""tessera: warehouse lab work expressed as Spark DataFrame jobs.

The package loads staged CSV and JSON documents, shreds JSON into typed
columns, analyses market prices and company filings, and keeps table history
as plain data so that tables can be cloned, read as of an earlier statement,
restored and undropped.

Layout:

* ``sources``   -- readers for the warehouse tables and staged files
* ``functions`` -- Column-level helpers (JSON, ratios, CSV fields)
* ``operators`` -- reusable DataFrame operators (latest-per-key, graph
  components, table-history state reconstruction)
* ``plans``     -- the analyses and jobs, one function per job
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
