"""hubflow: Spark jobs for the data work behind a hub of models, datasets and apps.

The package is a set of plain functions from DataFrames to DataFrames, planned by
Catalyst.  ``sources`` reads and writes tables, ``functions`` holds column
expressions, ``operators`` holds reusable relational building blocks (mutations,
numbering, versioned commits, graph and sketch helpers), ``plans`` holds the jobs a
data team runs over the hub's tables, and ``streaming`` holds the Structured
Streaming forms of the jobs that consume feeds.
"""

from hubflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
