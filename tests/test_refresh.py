"""Stored tables that grow with the landing equal a full build and leave old files alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gemline import jobs
from gemline.plans.refresh import SCHEMAS, TableStore
from gemline.plans.tables import product_line_items
from gemline.schemas import LINEAGE_FIELDS
from gemline.session import use_utc
from gemline.sources.landing import Landing


def _content(df):
    columns = sorted(c for c in df.columns if c not in LINEAGE_FIELDS)
    return sorted((tuple(r) for r in df.select(columns).collect()), key=str)


def _files(root):
    """Size and time of writing of every data file."""
    paths = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {path: (os.stat(path).st_size, os.stat(path).st_mtime_ns) for path in paths}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_tables_refreshed_in_rounds_equal_a_full_build(spark, request, tmp_path, folder):
    landing_root = request.getfixturevalue(folder)
    use_utc(spark)
    landing, root = Landing(spark, landing_root), str(tmp_path)
    lines, orders, catalogue = landing.feed_lines(), landing.order_events(), landing.catalog_xml()
    nothing = orders.filter(F.lit(False))
    early = lines.filter(~F.col("file_path").contains("/2018.csv/"))
    TableStore(spark, root).refresh(early, nothing, catalogue.filter(F.lit(False)))
    TableStore(spark, root).refresh(early, orders, catalogue)
    before = _files(root)
    TableStore(spark, root).refresh(lines, orders, catalogue)
    after = _files(root)
    assert before.items() <= after.items()
    assert not any("/products/" in path for path in after.keys() - before.keys())
    assert set(TableStore(spark, root).refresh(lines, orders, catalogue).values()) == {0}
    assert _files(root) == after

    store, wh = TableStore(spark, root), jobs._wh(spark, landing_root)
    items = wh.line_items().unionByName(wh.streamed_line_items())
    expected = {
        "batched_orders": wh.batched_orders(),
        "sales_reps": wh.sales_reps(),
        "orders": wh.orders().unionByName(wh.streamed_orders()),
        "line_items": items,
        "products": wh.products(),
        "product_line_items": product_line_items(items, wh.products()),
    }
    assert expected.keys() == SCHEMAS.keys()
    for name, full in expected.items():
        assert _content(store.table(name)) == _content(full), name


def test_a_refresh_that_stopped_is_not_seen_and_is_done_again(spark, sf_small, tmp_path, monkeypatch):
    landing, root = Landing(spark, sf_small), str(tmp_path)
    landed = landing.feed_lines(), landing.order_events(), landing.catalog_xml()
    first = landed[0].filter(F.col("file_path").contains("/2017.txt/"))
    TableStore(spark, root).refresh(first, *landed[1:])
    before = TableStore(spark, root).row_counts().collect()

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_add_product_lines", stops)
        with pytest.raises(RuntimeError):
            TableStore(spark, root).refresh(*landed)
    assert TableStore(spark, root).row_counts().collect() == before
    TableStore(spark, root).refresh(*landed)
    TableStore(spark, f"{root}/other").refresh(*landed)
    assert TableStore(spark, root).row_counts().collect() == TableStore(spark, f"{root}/other").row_counts().collect()
