"""Road-collision risk analytics on Spark: cleaning, hotspots, severity models and monitoring."""

__version__ = "0.1.0"
