"""Order JSON parsing, shared by the batch read and the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemline.operators.spread import spread
from gemline.schemas import ORDER_JSON


def is_json_object(col: Column | str) -> Column:
    """True when the text is a complete JSON object (not an array, not cut off)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.json_object_keys(c).isNotNull()


#: Types that a JSON value may have for a column type, as Spark names them.
_KINDS = {"string": "STRING", "bigint": "BIGINT", "double": "(BIGINT|DOUBLE|DECIMAL.*)"}


def _typed(value: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``; NULL where it has another type."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        fields = [_typed(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(found.startswith("OBJECT"), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.when(found.startswith("ARRAY"), F.transform(items, lambda item: _typed(item, kind.elementType)))
    name = kind.simpleString()
    return F.when(found.rlike(f"^{_KINDS[name]}$"), F.try_variant_get(value, "$", name))


def parse_orders(events: DataFrame, body: str = "body", schema: T.StructType = ORDER_JSON) -> DataFrame:
    """Parses order bodies by a fixed schema, keeping the other columns.

    Field names match exactly, case included. A leaf of the wrong JSON type
    is NULL and the rest of the record is kept. Bodies that are not JSON
    objects are dropped.
    """
    others = [c for c in events.columns if c != body]
    read = events.filter(is_json_object(body)).withColumn(body, F.try_parse_json(body))
    leaves = [_typed(F.try_variant_get(body, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema.fields]
    return read.select(*others, *leaves)


def read_order_events(events: DataFrame) -> DataFrame:
    """Batch read of landed order files: one row per distinct valid file.

    A file listed twice is one file; its rows are identical copies, so a
    plain ``distinct`` (a hash aggregate) keeps one.
    """
    files = spread(events.select("file_path", "body")).distinct()
    return parse_orders(files).select("file_path", *[f.name for f in ORDER_JSON.fields])
