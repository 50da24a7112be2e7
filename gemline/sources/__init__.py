"""Readers: the landing tables, the three feed formats, XML and JSON."""

from gemline.sources.datasets import read_dataset, read_table
from gemline.sources.delimited import read_csv, read_tsv
from gemline.sources.fixed_width import read_fixed_width
from gemline.sources.json import is_json_object, parse_orders, read_order_events
from gemline.sources.landing import Landing, landing_table
from gemline.sources.xml import read_product_elements, read_product_files

__all__ = [
    "Landing",
    "is_json_object",
    "landing_table",
    "parse_orders",
    "read_csv",
    "read_dataset",
    "read_fixed_width",
    "read_order_events",
    "read_product_elements",
    "read_product_files",
    "read_table",
    "read_tsv",
]
