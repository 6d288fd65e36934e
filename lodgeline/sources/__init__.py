"""Sources and sinks: listings CSV deliveries and partitioned Parquet tables."""

__all__ = []
