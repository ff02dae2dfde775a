"""rowfuse: keyless table fusion on Spark.

Clean, collapse and encode two tables that share no key, align their columns
by statistical association, embed their rows as vectors, match the rows
one-to-one by similarity, and fit and evaluate models on the fused result.
Every operator takes and returns Spark DataFrames; the heavy work runs as
Spark jobs (scans, aggregations, joins, windows, Arrow batch kernels).
"""

__version__ = "0.1.0"
