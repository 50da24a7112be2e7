"""Shingle sets and fast similarity sketches of texts."""

from __future__ import annotations

import math

import numpy as np

from gemline.llm.word_hashes import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Elements whose owners are compared at a time.
COLUMNS = 2048


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        runs = mix(runs * _STEP + words[k : len(words) - width + 1 + k])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates; two sets agree in each with their Jaccard similarity.

    Each round throws every element into one hashed bin with a hashed value,
    and a bin keeps its least value of the earliest round that reaches it.
    From round ``size`` on, round ``size + b`` throws all elements into bin
    ``b``, so that after twice ``size`` rounds no bin of a set that is not
    empty can be vacant. A set of more than ``size * ln(size)`` elements is
    usually done after one round.
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    if not len(elements):
        return bins
    # So many throws leave a bin vacant in about one set of eight.
    first, step = 0, math.ceil(size * (math.log(size) + 2) / len(elements))
    while first < 2 * size:
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        thrown = mix(elements[None, :] ^ mix((rounds + np.uint64(1)) * _STEP))
        chosen = ((thrown & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        chosen = np.where(rounds >= size, rounds - np.uint64(size), chosen)
        values = (rounds << np.uint64(40)) | (thrown >> np.uint64(24))
        np.minimum.at(bins, chosen.ravel().astype(np.int64), values.ravel())
        if bins.max() != np.iinfo(np.uint64).max:
            break
        first += step
    return bins


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` neighbouring coordinates."""
    bands = coordinates.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * _STEP
    for k in range(rows):
        keys = mix(keys * _STEP + bands[:, k])
    return keys


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set on the left and on the right whether 100 * |a & b| >= percent * |a | b|.

    Counts shared elements as a product of membership matrices, some elements at a time.
    """
    sides = []
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for sets in (left, right):
        elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(both, elements), max(0, len(both) - 1))
        known = both[at] == elements if len(both) else np.zeros(len(elements), bool)
        order = np.argsort(at[known], kind="stable")
        sides.append((at[known][order], owners[known][order], len(sets)))
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(both), COLUMNS):
        parts = []
        for at, owners, n in sides:
            here = slice(*np.searchsorted(at, [start, start + COLUMNS]))
            part = np.zeros((n, COLUMNS), np.float32)
            part[owners[here], at[here] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])
    return (100 + percent) * shared.astype(np.int64) >= percent * sizes
