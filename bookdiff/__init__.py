"""Day-over-day change tracking for a sales order book, built on Spark.

The package turns dated snapshots of order lines into classified line
changes (new, deleted, fulfilled, modified), daily metrics, reconciliations
and lifecycle reports.  Every transformation is a DataFrame-to-DataFrame
function; reads and writes live in ``sources`` and the batch and streaming
jobs in ``plans`` and ``streaming``.
"""

__all__ = ["schemas"]
