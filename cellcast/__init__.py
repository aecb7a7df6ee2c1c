"""Road-traffic demand features and forecasts per map cell, computed with PySpark."""

__version__ = "0.1.0"
