"""Words of many texts as 64-bit hashes, computed on whole buffers with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. All of these are single bytes
in UTF-8, so words are found and hashed on the encoded bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; longer texts are cut between words.
BUFFER_BYTES = 1 << 18
WHITE_SPACE = b" \t\n\v\f\r"

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, BUFFER_BYTES + 2), _powers(_INVERSE, BUFFER_BYTES + 2)


def _hash_buffer(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of one buffer.

    A word's hash is a polynomial over its bytes modulo 2**64. Running sums
    over the buffer give all words at once; each is then shifted back to the
    start of the buffer, so a word hashes alike wherever it stands.
    """
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _POWERS, _INVERSES
    if len(data) >= len(powers):
        powers, inverses = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts])


def _segments(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        while len(data) > BUFFER_BYTES:
            cut = max(data.rfind(bytes([c]), 0, BUFFER_BYTES) for c in WHITE_SPACE)
            if cut <= 0:
                later = [at for c in WHITE_SPACE if (at := data.find(bytes([c]), BUFFER_BYTES)) >= 0]
                if not later:
                    break
                cut = min(later)
            yield number, data[:cut]
            data = data[cut:]
        yield number, data


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; none for a null or blank text."""

    def buffers() -> Iterator[list[tuple[int, bytes]]]:
        group, size = [], 0
        for number, data in _segments(texts):
            if group and size + len(data) > BUFFER_BYTES:
                yield group
                group, size = [], 0
            group.append((number, data))
            size += len(data) + 1
        if group:
            yield group

    def hashed() -> Iterator[tuple[int, np.ndarray]]:
        for group in buffers():
            data = np.frombuffer(b"\n".join(d for _, d in group), np.uint8)
            starts, hashes = _hash_buffer(data)
            ends = np.cumsum([len(d) + 1 for _, d in group])
            cuts = np.searchsorted(starts, ends[:-1])
            yield from zip((n for n, _ in group), np.split(hashes, cuts), strict=True)

    for _, parts in itertools.groupby(hashed(), key=lambda part: part[0]):
        found = [hashes for _, hashes in parts]
        yield found[0] if len(found) == 1 else np.concatenate(found)
