"""Licence scan: canonical digests of whole texts, looked up among known licences.

A text and a licence that differ only in case, punctuation, line breaks,
copyright lines or equivalent spellings have the same digest. The scan looks
up every whole document and every line of one, so that a notice that stands on
a line of its own is found as well. It runs as Spark SQL expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.known_licences import TEXTS

#: Spellings that count as the one on the right.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
#: Lines that name the holder and year of a copyright, which differ between copies: after the word
#: a sign or year, or a holder and then the year; or a sign and a year without the word.
COPYRIGHT_LINE = (
    r"(?m)^[^\w\n]*("
    r"copyright[ \t]+(\(c\)|©|<?\[?(\d{4}|year|yyyy))[^\n]*"
    r"|copyright[ \t]+(?!treaty)[^\n]{1,80}?[ \t,](19|20)\d\d([-–, ]+\d{4})*[^\w\n]*(all rights reserved[^\w\n]*)?"
    r"|(\(c\)|©)[ \t]*(copyright[ \t]*)?<?\[?(\d{4}|year|yyyy)[^\n]*"
    r"|all rights reserved[^\w\n]*"
    r")$"
)
#: The clause that names those whose names are not to be used, in canonical words.
NAMES_CLAUSE = r"neither the names? of .{1,200}? nor the names of (its|their|the) contributors"


def canonical(text: Column) -> Column:
    """``text`` in lower case as words with single spaces, without copyright lines, in one spelling."""
    words = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(words, NAMES_CLAUSE, "neither the name of the copyright owner nor the names of its contributors"))


def known_digests(documents: DataFrame, texts: dict[str, list[str]] = TEXTS) -> DataFrame:
    """Digest and licence of each known text."""
    rows = [(name, text) for name, versions in texts.items() for text in versions]
    table = documents.sparkSession.createDataFrame(rows, "licence string, text string")
    return table.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def scan_licences(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", known: DataFrame | None = None
) -> DataFrame:
    """One row for each document and licence found in it: ``doc_id, licence, whole_text, n_lines``.

    ``whole_text`` tells that the document is the licence and nothing else;
    ``n_lines`` counts the lines that hold it. Null and empty texts, and texts
    without a known licence, give no row. Rows that repeat an id count as
    one document. ``known`` (licence, digest) is a table of licences, so it is
    broadcast; the default has about a hundred rows.
    """
    known = known_digests(documents) if known is None else known
    text = F.col(f"`{text_column}`")
    lines = F.split(text, "\n")
    whole = F.struct(F.lit(True).alias("whole"), text.alias("text"))
    units = F.concat(F.array(whole), F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))))
    # A digest that is never null is not computed a second time to look for nulls before the join.
    digest = F.coalesce(F.sha2(canonical(F.col("unit.text")), 256), F.lit(""))
    return (
        documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.explode(units).alias("unit"))
        .select("doc_id", "unit.whole", digest.alias("digest"))
        .join(F.broadcast(known), "digest")
        .groupBy("doc_id", "licence")
        .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
    )
