"""Spark-native analytics for golf launch-monitor practice and skills-test reports.

The package turns landed report documents into shot and shot-group tables,
merges overlapping reports with deterministic deduplication, keeps an import
ledger of report links, and computes club and target statistics as DataFrame
operators that run unchanged from a laptop to a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
