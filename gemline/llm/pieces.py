"""SentencePiece encoding and decoding with BPE models, by streaming Viterbi.

A model of merges has one valid split of each text, and a split is valid if
every two neighbouring pieces would stay apart were they merged on their own.
So each position has at most one last piece that continues a valid path. The
encoder keeps these back-pointers for a window bounded by the longest piece and
commits ids as soon as all paths that can still grow share a boundary.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.remembered import Remembered
from gemline.llm.stored import use_small_batches

SPACE = "▁"
#: Bytes that remembered words and pairs of pieces may take in a worker, about, and the longest such word.
WORD_BYTES, PAIR_BYTES, WORD_CHARS = 96 << 20, 32 << 20, 64

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Letters and digits apart from marks. Few vocabularies join them; the superscript is an exception in some.
_LETTER, _MARK = "[^\\W_²]", f"(?:[^\\w{SPACE}]|[_²])"
_PARTS = re.compile(f"{SPACE}*(?:{_LETTER}+|{_MARK}+)|{SPACE}+")
_JOINED = re.compile(f"{_LETTER}{_MARK}|{_MARK}{_LETTER}")


#: Scores of the merges that build a piece, and its first and last part before each of them.
Steps = tuple[list[float], list[str], list[str]]


class PieceCodec:
    """Encodes and decodes texts as the model's own library does, for BPE models with byte pieces."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        bytes_at = {i: int(self.names[i][3:-1], 16) for i in every if model.is_byte(i)}
        self.byte_ids = {byte: i for i, byte in bytes_at.items()}
        if len(self.byte_ids) != 256 or any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("the model needs all byte pieces and none that joins words")
        self.written = [name.replace(SPACE, " ").encode() if name in self.ids else b"" for name in self.names]
        for i, byte in bytes_at.items():
            self.written[i] = bytes([byte])
        # No piece goes on behind a word, so words are split one by one; most models allow smaller parts.
        self.units = _WORDS if any(map(_JOINED.search, self.ids)) else _PARTS
        # Ids of words, and whether two pieces stay apart.
        self.known, self.apart = Remembered(WORD_BYTES), Remembered(PAIR_BYTES)
        self.steps: dict[str, Steps | None] = {}

    def _steps(self, piece: str) -> Steps | None:
        """How merging builds a piece from its characters, the best pair first, the leftmost of equals."""
        if piece not in self.steps:
            parts, scores, firsts, lasts = list(piece), [], [piece[:1]], [piece[-1:]]
            while len(parts) > 1:
                pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                scores.append(max(pairs))
                if scores[-1] == -np.inf:
                    break
                at = pairs.index(scores[-1])
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.steps[piece] = ([*scores, -np.inf], firsts, lasts) if len(parts) < 2 else None
        return self.steps[piece]

    def _stays(self, before: str, piece: str, pair: str) -> bool:
        """Whether merging leaves the two pieces as they are; ``pair`` is the key to remember it by."""
        stays = self.apart.get(pair)
        if stays is None:
            stays = self._built_apart(self._steps(before), self._steps(piece))
            self.apart.add(pair, stays)
        return stays

    def _built_apart(self, left: Steps | None, right: Steps | None) -> bool:
        """Builds two pieces side by side, the better step first.

        They stay apart if joining their ends is never the best step.
        """
        if left is None or right is None:
            return False
        (of_left, _, lasts), (of_right, firsts, _), known = left, right, self.scores
        i = j = 0
        while True:
            a, b, across = of_left[i], of_right[j], known.get(lasts[i] + firsts[j]) if lasts[i] else None
            if across is not None and across > a and across >= b:
                return False
            if a >= b:
                if a == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text in which blanks are already written as ``SPACE``."""
        # Last piece of the valid path to each position from ``committed`` on.
        last, committed, longest, ids, apart = [""], 0, self.longest, self.ids, self.apart
        for end in range(1, len(text) + 1):
            for start in range(max(committed, end - longest), end):
                piece = text[start:end]
                if piece in ids or end - start == 1:
                    before = last[start - committed]
                    pair = f"{before} {piece}"
                    stays = apart.recent.get(pair)
                    if stays is None:
                        stays = self._stays(before, piece, pair)
                    if stays:
                        break
            else:
                raise ValueError(f"the model cannot split {text[committed:end]!r}")
            last.append(piece)
            if end - committed >= 4 * longest:
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    ahead = max(alive)
                    alive.remove(ahead)
                    alive.add(ahead - len(last[ahead - committed]))
                shared = alive.pop()
                yield from self._path(last, shared - committed)
                last, committed = last[shared - committed :], shared
        yield from self._path(last, len(text) - committed)

    @staticmethod
    def _path(last: list[str], at: int) -> list[str]:
        """The pieces that lead to a position, by following the last ones back."""
        path = []
        while at > 0:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def _unit(self, unit: str) -> bytes:
        ids = self.known.get(unit)
        if ids is None:
            found: list[int] = []
            for piece in self.pieces(unit):
                known = self.ids.get(piece)
                found.extend([known] if known is not None else [self.byte_ids[byte] for byte in piece.encode("utf-8", "replace")])
            ids = np.array(found, "<i4").tobytes()
            if len(unit) <= WORD_CHARS:
                self.known.add(unit, ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return np.empty(0, np.int32)
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.known.recent.get, units))
        return np.frombuffer(b"".join([self._unit(unit) if ids is None else ids for unit, ids in zip(units, found, strict=True)]), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the blank that encoding puts in front."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _codec_of(path: str, changed: float) -> PieceCodec:
    return PieceCodec(path)


def kept_codec(path: str) -> PieceCodec:
    """The codec of a model file, which a worker keeps from task to task with all words that it has learned."""
    return _codec_of(path, os.path.getmtime(path))


def _model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    documents: DataFrame, text: str = "text", ids: str = "ids", model_file: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Adds the piece ids of every whole text; null and empty texts have none.

    With ``decoded``, the text that the ids give back is added in the same pass.
    Columns that are already named so are replaced. The model defaults to
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    path = _model_file(model_file)
    use_small_batches(documents.sparkSession)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = kept_codec(path)
        for batch in batches:
            found = [codec.encode(value) for value in batch]
            columns = {"ids": found}
            if decoded:
                columns["text"] = [codec.decode(value.tolist()) for value in found]
            yield pd.DataFrame(columns)

    schema = "ids array<int>, text string" if decoded else "ids array<int>"
    both = documents.withColumn("_pieces", F.pandas_udf(encode, schema)(F.col(f"`{text}`")))
    added = {ids: F.col("_pieces.ids")} | ({decoded: F.col("_pieces.text")} if decoded else {})
    return both.withColumns(added).drop("_pieces")


def decode_pieces(encoded: DataFrame, ids: str = "ids", text: str = "decoded", model_file: str | None = None) -> DataFrame:
    """Adds the text of every list of piece ids; a null list gives an empty text."""
    path = _model_file(model_file)
    use_small_batches(encoded.sparkSession)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = kept_codec(path)
        for batch in batches:
            yield pd.Series(["" if value is None else codec.decode(value.tolist()) for value in batch], dtype=object)

    return encoded.withColumn(text, F.pandas_udf(decode, "string")(F.col(f"`{ids}`")))
