"""Order analytics on Spark.

Loads fixed-width, tab-separated and comma-separated order feeds, an XML
product catalogue and a stream of JSON order files into fact and dimension
tables, keeps them current with Structured Streaming, checks them with
data-quality rules, and answers sales questions over them. Everything runs
as DataFrame plans; no Python code runs per row.
"""

__version__ = "0.1.0"
