"""One function of (spark, folder) for each operator over the tables of a corpus folder.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemline.llm import language, quality
from gemline.llm.exact_search import exact_top_k
from gemline.llm.licence_scan import scan_licences
from gemline.llm.main_text import extract_main_text
from gemline.llm.near_duplicates import near_duplicates
from gemline.llm.neighbour_search import nearest_neighbours
from gemline.llm.packing import pack
from gemline.llm.pieces import encode_pieces
from gemline.llm.source_mix import mix_sources
from gemline.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: Words in a shingle when near duplicates are looked for in a whole corpus.
SHINGLE_WORDS = 4
#: Every so many-th vector by id is a query.
QUERY_STEP = 20
#: Weights of the sources in order of their names, again and again, and the size of the mix against the corpus.
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by host and path rules and else by the model."""
    judged = judge_urls(table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that a document is or names on a line of its own."""
    return scan_licences(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"), width=SHINGLE_WORDS)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the greatest integer inner product for each query vector."""
    return exact_top_k(table(spark, folder, "embeddings"), F.col("id") % QUERY_STEP == 0)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of each query vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("id") % QUERY_STEP == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a document is good, from its text and the record of its source."""
    documents = table(spark, folder, "documents")
    classifier = quality.train(documents, table(spark, folder, "labels"))
    return quality.judge_quality(documents, classifier).select(
        "doc_id", "source", "text_score", "site_score", "score", "good"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter, chosen by a checksum of the id, is held out from learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(documents, language.train(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences with an even mixture of sources."""
    return pack(table(spark, folder, "documents"))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, as number and hash, and whether decoding gives its text back."""
    decoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), same.alias("lossless"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of given proportions, repeats included."""
    documents = table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1)
    weights = documents.select("source").distinct().withColumn("weight", weight)
    return mix_sources(documents, weights, share=MIX_SHARE).select("doc_id", "size", "source_size", "target", "taken", "source", "first")
