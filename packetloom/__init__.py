"""Network traffic analytics on Spark: packet captures, flow reports and sensor telemetry."""

__version__ = "0.1.0"
