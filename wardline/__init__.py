"""Clinical and billing reporting jobs on Spark.

The package turns pooled clinical and cashier records into reporting tables:
daily revenue and receivables, readable marts with decoded answers, typed
staging tables flattened from observations, appointment and regimen views,
integrity checks, phonetic duplicate search and incremental refreshes.

Layout:

* ``sources``   -- reading tables, versioned writes, the run log, schema conformance
* ``functions`` -- column-level helpers (status matching, decoding, rounding, phonetic keys)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``specs``     -- data that drives the operators (department buckets, decodes, layouts)
* ``plans``     -- whole jobs over a folder of tables, each ``(spark, root) -> DataFrame``
* ``streaming`` -- Structured Streaming versions of the refresh jobs
"""

__version__ = "0.1.0"
