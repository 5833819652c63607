"""Product recommendations for advertisers, computed, published and audited with Spark."""

__version__ = "0.1.0"
