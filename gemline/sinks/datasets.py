"""Dataset writes: replace, and append with a schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gemline.schemas import same_columns


class SchemaMismatch(ValueError):
    """An append whose column names or types differ from the target's."""


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Creates or replaces the dataset at ``path``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the dataset at ``path``, or None when there is none."""
    try:
        return spark.read.format(fmt).load(path).schema
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def check_append(df: DataFrame, target: T.StructType) -> None:
    """Raises :class:`SchemaMismatch` unless ``df`` matches ``target``.

    Names and types are compared as a set, ignoring order and nullability.
    """
    if not same_columns(df.schema, target):
        have = {(f.name, f.dataType.simpleString()) for f in df.schema.fields}
        want = {(f.name, f.dataType.simpleString()) for f in target.fields}
        raise SchemaMismatch(f"append refused: extra {sorted(have - want)}, missing {sorted(want - have)}")


def append_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends to the dataset at ``path`` if the schemas match, else refuses.

    A plain Parquet append accepts any schema, so the check comes first. The
    columns are put in the target's order so files stay uniform. When there is
    no dataset yet, the append creates it.
    """
    target = stored_schema(df.sparkSession, path, fmt)
    if target is None:
        df.write.format(fmt).mode("append").save(path)
        return
    check_append(df, target)
    df.select(*[f.name for f in target.fields]).write.format(fmt).mode("append").save(path)
