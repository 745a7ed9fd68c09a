"""Daily machining reports and shop-floor analytics for CNC machine shops, on Spark."""

__version__ = "0.1.0"
