"""Language identification: the family first, then pairwise linear SVMs within it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.stored import use_small_batches

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

UNKNOWN = "und"
#: Hashed byte trigrams of the text in lower case, with one space for all that stands between words.
FEATURES = 1 << 13
#: Labelled texts to learn from, for each language, and how many characters of each at most.
EXAMPLES, EXAMPLE_CHARS = 700, 20_000
#: Bytes that are looked at together, which bounds memory for very long texts.
SEGMENT = 1 << 20
#: Texts or features that are looked at together while learning, which bounds the copies of what is learned from.
BLOCK = 256
#: Share of random bytes that is mixed into what is learned of a language, for features that it has not shown yet.
SMOOTHING = 0.02
#: Each byte, with a space for digits, punctuation and all else in ASCII that is no letter.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all byte trigrams, a segment at a time."""
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    for start in range(0, len(data) - 2, SEGMENT):
        part = data[start : start + SEGMENT + 2].astype(np.uint32)
        code = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(19)


def _shares(text: str) -> np.ndarray:
    counts = sum(np.bincount(found, minlength=FEATURES) for found in _trigrams(text))
    return (counts / counts.sum()).astype(np.float32)


def _svm(x: np.ndarray, side: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear SVM (squared hinge loss), by accelerated gradient descent.

    ``side`` is 1 or -1; both sides weigh the same, whatever their numbers.
    """
    weight = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    w, b, w_old, b_old = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    squares = np.concatenate([(x[k : k + BLOCK] ** 2).sum(1) for k in range(0, len(x), BLOCK)])
    rate = 0.5 / (1e-3 + float((weight * squares).sum()) + 1)
    for step in range(steps):
        pull = step / (step + 3)
        w_at, b_at = w + pull * (w - w_old), b + pull * (b - b_old)
        slack = np.maximum(0, 1 - side * (x @ w_at + b_at)) * side * weight
        w_old, b_old = w, b
        w, b = w_at + rate * (2 * slack @ x - 1e-3 * w_at), b_at + rate * 2 * float(slack.sum())
    return w, b


class Votes:
    """One SVM for each pair of classes; the class with the largest sum of margins wins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1]), np.float32)
        self.offsets = np.zeros(len(self.pairs))
        for k, (a, b) in enumerate(self.pairs):
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            side = np.where(labels[rows] == self.classes[a], 1, -1).astype(np.float32)
            self.weights[k], self.offsets[k] = _svm(x if rows.all() else x[rows], side)

    def choose(self, margins: np.ndarray) -> tuple[str, float]:
        """The winner, and its chance against the closest other class by a logistic curve of the margin."""
        if not self.pairs:
            return self.classes[0], 1.0
        sums, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, np.clip(margins + self.offsets, -1, 1), strict=True):
            sums[a], sums[b] = sums[a] + margin, sums[b] - margin
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = int(sums.argmax())
        return self.classes[best], float(1 / (1 + np.exp(-4 * least[best])))


def _likelihood(spread: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each feature is in texts like these than in random bytes."""
    chance = spread.mean(0, dtype=np.float64) * FEATURES + SMOOTHING
    return np.log(chance / (1 + SMOOTHING))


def _least_likelihood(spread: np.ndarray) -> float:
    """The mean likelihood that a text needs to count as one of a language, given its learned texts.

    Each half of the texts is held out once and measured by the other half. The
    limit is half of their median, or lower where more than one in a hundred
    would miss that. It is not below that of random bytes, which mislabelled
    texts could bring about, unless half of the texts are.
    """
    halves = spread[::2], spread[1::2]
    if not len(halves[1]):
        return 0.0
    held_out = np.concatenate([halves[0] @ _likelihood(halves[1]), halves[1] @ _likelihood(halves[0])])
    middle, lowest = np.quantile(held_out, [0.5, 0.01])
    return float(max(0, min(middle / 2, lowest)) if middle > 0 else lowest)


class LanguageModel:
    """Predicts one of the languages that it has learned from labelled texts."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        spread = np.empty((len(texts), FEATURES), np.float32)
        for row, text in zip(spread, texts, strict=True):
            row[:] = _shares(text)
        scale = 1 / (np.concatenate([spread[:, k : k + BLOCK].std(0) for k in range(0, FEATURES, BLOCK)]) + 1e-4)
        labels = np.array(languages)
        families = np.array([_FAMILY.get(code, code) for code in languages])
        likelihoods, self.least, self.noise = {}, {}, {}
        for code in sorted(set(languages)):
            learned = spread[labels == code]
            seen = likelihoods[code] = _likelihood(learned)
            self.least[code] = _least_likelihood(learned)
            self.noise[code] = float((learned.mean(0) @ (seen**2)) ** 0.5)
        self.place = {code: k for k, code in enumerate(likelihoods)}
        # In place, as there may be no room for a second table of this size.
        spread *= scale
        self.levels = [Votes(spread, families)]
        self.within = {}
        for family in self.levels[0].classes:
            self.within[family] = len(self.levels)
            self.levels.append(Votes(spread[families == family], labels[families == family]))
        stacked = np.concatenate([level.weights for level in self.levels]) * scale
        self.table = np.ascontiguousarray(np.concatenate([stacked, list(likelihoods.values())]).T.astype(np.float32))
        self.cuts = np.cumsum([len(level.pairs) for level in self.levels])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language and score of a text, and whether it is like the learned texts of that language.

        ``und``, 0 and false without any letter. The score compares the learned
        languages only, so a text in any other can have a high one. A short
        text may be less alike, by as much as chance explains.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = sum(np.bincount(found, minlength=FEATURES) for found in _trigrams(text))
        *margins, likelihoods = np.split(counts.astype(np.float32) @ self.table / counts.sum(), self.cuts)
        family, sure = self.levels[0].choose(margins[0])
        level = self.within[family]
        language, surer = self.levels[level].choose(margins[level])
        chance = self.noise[language] / counts.sum() ** 0.5
        return language, sure * surer, bool(likelihoods[self.place[language]] + chance >= self.least[language])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", examples: int = EXAMPLES) -> LanguageModel | None:
    """Learns from about ``examples`` distinct texts of each language, chosen by a hash of the text.

    Texts of more than ``EXAMPLE_CHARS`` characters take part where a language
    has too few short ones, with so many characters from their first letter on.
    This bounds what the driver holds; there must be no more than a few hundred
    languages. None without a text that has a letter and a language.
    """
    column = F.col(f"`{text}`")
    known = labelled.select(
        column.alias("text"),
        F.col(f"`{lang}`").alias("lang"),
        F.xxhash64(column).alias("hash"),
        (F.length(column) > EXAMPLE_CHARS).alias("long"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = known.select("lang", "hash", "long").distinct().groupBy("lang")
    counts = distinct.agg(F.count_if(~F.col("long")).alias("short_texts"), F.count_if("long").alias("long_texts"))
    wanted = F.when(F.col("long"), examples - F.col("short_texts")).otherwise(examples)
    share = wanted / F.when(F.col("long"), F.col("long_texts")).otherwise(F.col("short_texts"))
    chosen = F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)
    start = F.when(F.col("long"), F.regexp_instr("text", F.lit(r"\p{L}"))).otherwise(1)
    excerpt = F.substring("text", start, F.lit(EXAMPLE_CHARS)).alias("text")
    rows = known.join(F.broadcast(counts), "lang").filter(chosen).select(excerpt, "lang").distinct().collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return LanguageModel([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score, alike`` of every row, from its whole text alone.

    ``alike`` is false for texts in a language that was not learned. A null
    text and one without letters are ``und`` with score 0 and not alike, and so
    is every text if there is no model. Repeated rows stay, and so do null ids.
    """
    use_small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            found = [known.predict(text) if known else (UNKNOWN, 0.0, False) for text in batch["text"]]
            columns = pd.DataFrame(found, columns=["lang_pred", "score", "alike"])
            yield columns.assign(doc_id=batch["doc_id"].array)[["doc_id", "lang_pred", "score", "alike"]]

    # Ids travel as text: pandas turns whole numbers beside nulls into floats.
    key = F.col(f"`{id_column}`").alias("doc_id")
    kind = documents.select(key).schema["doc_id"].dataType
    found = documents.select(key.cast("string"), F.col(f"`{text_column}`").alias("text")).mapInPandas(
        predict, "doc_id string, lang_pred string, score double, alike boolean"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def in_known_languages(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The rows whose text is like the learned texts of its language, none if there is no model."""
    use_small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def alike(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value is not None and shared.value.predict(text)[2] for text in texts], dtype=bool)

    return documents.filter(F.pandas_udf(alike, "boolean")(F.col(f"`{text_column}`")))
