"""Turns a crawl of documents into packed training sequences.

Each stage gets what the one before it kept. Run it as
``run(spark, folder)`` on a folder with ``documents`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gemline.llm import language, quality
from gemline.llm.near_duplicates import without_near_duplicates
from gemline.llm.packing import pack
from gemline.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, given their text and source."""
    classifier = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge_quality(docs, classifier).filter("good").select(docs.columns)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is like the others in one of the languages of the corpus."""
    return language.in_known_languages(docs, language.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("language", documents_in_known_languages),
    ("near duplicates", one_of_each_group),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
