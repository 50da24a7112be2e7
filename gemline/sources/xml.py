"""Product catalogue parsing from XML elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemline.operators.spread import spread
from gemline.schemas import PRODUCT_XML


def _product(row: Callable[[str], Column]) -> list[Column]:
    """The catalogue's columns, given a way to get at a field of a parsed element."""
    price = row("price")
    return [
        row("_product_id").alias("product_id"),
        row("color").alias("color"),
        row("model_name").alias("model_name"),
        row("model_number").alias("model_number"),
        price["_base_price"].try_cast("double").alias("base_price"),
        price["_color_adj"].try_cast("double").alias("color_adj"),
        price["_size_adj"].try_cast("double").alias("size_adj"),
        price["amount"].try_cast("double").alias("price"),
        row("size").alias("size"),
    ]


def read_product_elements(
    elements: DataFrame, xml: str = "xml", schema: T.StructType = PRODUCT_XML, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One typed row per ``<product>`` element, by an explicit schema, with the columns in ``keep``.

    The explicit schema keeps ``model_number`` as text, so leading zeros
    survive, and saves an inference pass. Entities are decoded and white space
    around values is dropped by the XML reader. A number that cannot be read is
    NULL and leaves the other fields as they are.
    """
    x = F.from_xml(F.col(xml), schema, {"rowTag": "product", "ignoreSurroundingSpaces": "true", "mode": "PERMISSIVE"})
    return spread(elements).select(*_product(lambda name: x[name]), *keep)


def read_product_files(spark: SparkSession, path: str, schema: T.StructType = PRODUCT_XML) -> DataFrame:
    """One typed row per ``<product>`` element of catalogue files, typed like :func:`read_product_elements`."""
    reader = spark.read.option("rowTag", "product").option("ignoreSurroundingSpaces", "true")
    return reader.schema(schema).xml(path).select(*_product(F.col))
