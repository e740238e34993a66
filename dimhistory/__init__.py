"""Hierarchical dictionary with full type 2 change history, on Spark.

Level extracts of an administrative hierarchy are flattened into a
parent-child snapshot, merged into a dated version history and published to
CSV or a JDBC table through a staged, verified write.
"""

__version__ = "0.1.0"
