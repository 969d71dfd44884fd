"""Page-view and order analytics for a web shop, written as Spark jobs."""

__version__ = "0.1.0"
