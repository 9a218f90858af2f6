"""millrace: file ingestion, table consolidation and price analytics as Spark jobs.

Every public function takes and returns DataFrames (or Columns), so jobs compose with
``df.transform`` and run unchanged from a laptop to a cluster.
"""

__all__ = ["session"]
