"""Sales analytics on Spark: profit, margin, daily and product metrics, snapshot
publication and audits, expressed as DataFrame operations."""

__all__ = ["schemas"]
