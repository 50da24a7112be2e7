"""Mixes of sources on made-up documents."""

from __future__ import annotations

from collections import defaultdict

import pytest

from gemline.llm import source_mix
from gemline.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string, size int, row int, turn int"
#: Documents and words in each, by source.
SOURCES = {"a": (100, 50), "b": (300, 20), None: (10, 3), "": (1, 4000), "none": (5, 10)}


def _documents(spark):
    rows = [(s, k, n) for s, (docs, n) in SOURCES.items() for k in range(docs)]
    rows = [(i, "\tw w\n" * (n // 2) + "w" * (n % 2), s, 0, 0, 0) for i, (s, _, n) in enumerate(rows)]
    return spark.createDataFrame([*rows, (-1, None, "a", 0, 0, 0), (-1, " ", "a", 0, 0, 0)], SCHEMA)


@pytest.mark.parametrize("stretch", [1 << 16, 8])
def test_each_source_gives_its_target(spark, monkeypatch, stretch):
    monkeypatch.setattr(source_mix, "STRETCH", stretch)
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 5), ("", 1), ("none", 0), ("unused", 9)], "source string, weight int")
    mixed = mix_sources(_documents(spark), weights, share=1.2)
    found = mixed.collect()
    assert len(found) == sum(n for n, _ in SOURCES.values()) + 2
    # Two sources stop at twice their size, and two of equal weight share the rest.
    total = 1.2 * (5000 + 6000 + 30 + 4000 + 50)
    rest = total - 60 - 10_000
    targets = {"a": 10_000, "b": rest / 2, None: 60, "": rest / 2, "none": 0}
    taken = defaultdict(int)
    for row in found:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"] and (row["first"] is None) == (row["taken"] == 0)
        taken[row["source"]] += row["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 + target / 1000
    assert sum(taken.values()) == round(total)
    # All sources pass side by side: each has given about half of its target when half of the mix is out.
    early = [r["first"] for r in found if r["source"] == "b" and r["taken"]]
    assert 0.4 < sum(f < total / 2 for f in early) / len(early) < 0.6
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))


def test_a_mix_beyond_all_limits_takes_everything_as_often_as_allowed(spark):
    weights = spark.createDataFrame([(s, 1) for s in SOURCES], "source string, weight int")
    assert all(r["taken"] == 2 * r["size"] for r in mix_sources(_documents(spark), weights, share=5).collect())
    assert mix_sources(_documents(spark).limit(0), weights).collect() == []
    assert all(r["taken"] == 0 for r in mix_sources(_documents(spark), weights.limit(0)).collect())
