"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at points that depend only on the few symbols
around them, each phrase gets a name that depends only on its symbols, and the
names are parsed again, level by level, until one is left.  Equal substrings
are therefore cut and named alike wherever they stand, but for a few phrases at
their ends.  The fingerprint samples the names of a text's longer phrases, so
the share of equal places in two fingerprints estimates the share of phrases
that two texts have in common.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Places of a fingerprint, and the hex digits of each.
PLACES = 64
DIGITS = 4
# Phrases count from this level on; they span about 3 ** LEVEL characters.
LEVEL = 2
# Code points parsed together.  A longer text is parsed alone.
_AT_ONCE = 1 << 18
_COIN_TOSSES = 3
# Bits of a name kept beside the text's number (20 bits) and the place (6 bits).
_NAME_BITS = 38

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _merge_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of one repeated name by a single new name, so that neighbours differ."""
    repeats = names[1:] == names[:-1]
    repeats &= ~first[1:]
    if not repeats.any():
        return names, first
    starts = np.flatnonzero(np.concatenate([[True], ~repeats]))
    length = np.diff(starts, append=len(names)).astype(np.uint64)
    merged = names[starts]
    long = length > 1
    merged[long] = _mix(merged[long].astype(np.uint64) ^ _mix(length[long])).astype(names.dtype)
    return merged, first[starts]


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: small labels, different for neighbours.

    A label is the lowest bit in which a name differs from the one before it,
    with that bit's value.  Doing the same to the labels leaves 6 to 8 of them.
    """
    current = names
    for _ in range(_COIN_TOSSES):
        differ = np.empty_like(current)
        differ[0] = 1
        np.bitwise_xor(current[1:], current[:-1], out=differ[1:])
        differ[first] = 1
        lowest = differ & (~differ + differ.dtype.type(1))
        at = np.bitwise_count(lowest - differ.dtype.type(1))
        current = (2 * at + ((current & lowest) != 0)).astype(np.uint8)
    return current


def _cut(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name the phrases that begin at each text's start and at each local maximum of the labels."""
    labels = _labels(names, first)
    begins = first.copy()
    higher = labels[1:] > labels[:-1]
    begins[1:-1] |= higher[:-1] & ~higher[1:] & ~first[2:]
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts, append=len(names))
    phrases = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64)
    for place in range(int(sizes.max())):
        more = np.flatnonzero(sizes > place) if place else slice(None)
        phrases[more] = (phrases[more] ^ names[starts[more] + place]) * np.uint64(0xD6E8FEB86659FD93)
        phrases[more] ^= phrases[more] >> np.uint64(32)
    return _mix(phrases), first[starts]


def _sketch(texts: list[str]) -> list[str]:
    """Fingerprints of non-empty texts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.zeros(len(names), bool)
    first[np.cumsum(sizes) - sizes] = True
    found_names, found_docs, level = [], [], 0
    docs = np.arange(len(texts))
    while len(docs):
        names, first = _merge_runs(names, first)
        starts = np.flatnonzero(first)
        counts = np.diff(starts, append=len(names))
        # A text that is down to one name hands it in, whatever the level, and is done.
        if level >= LEVEL:
            found_names.append(names.astype(np.uint64))
            found_docs.append(np.repeat(docs, counts))
        else:
            found_names.append(names[starts[counts == 1]].astype(np.uint64))
            found_docs.append(docs[counts == 1])
        left = np.repeat(counts > 1, counts)
        names, first, docs = names[left], first[left], docs[counts > 1]
        if len(docs):
            names, first = _cut(names, first)
        level += 1
    names, docs = _mix(np.concatenate(found_names)), np.concatenate(found_docs)
    # The smallest name in each place stands for it: sort by text and place, then name.
    place = docs.astype(np.uint64) * np.uint64(PLACES) + (names >> np.uint64(58))
    keys = np.sort((place << np.uint64(_NAME_BITS)) | (names & np.uint64((1 << _NAME_BITS) - 1)))
    places = keys >> np.uint64(_NAME_BITS)
    begins = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    values = np.zeros(len(texts) * PLACES, np.uint64)
    values[places[begins].astype(np.int64)] = (keys[begins] & np.uint64((1 << _NAME_BITS) - 1)) | np.uint64(1)
    values = values.reshape(-1, PLACES)
    # An empty place borrows from the next filled one, so short texts are comparable too.
    at = np.where(values > 0, np.arange(PLACES), 2 * PLACES)
    ahead = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1]
    wrapped = np.where(ahead < PLACES, ahead, at.min(axis=1, keepdims=True))
    steps = (wrapped - np.arange(PLACES)) % PLACES
    filled = _mix(np.take_along_axis(values, wrapped, axis=1) + steps.astype(np.uint64))
    digits = (filled >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()
    return [digits[i : i + PLACES * DIGITS] for i in range(0, len(digits), PLACES * DIGITS)]


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text, a string of hex digits; zeros for null and empty texts."""
    out = ["0" * (PLACES * DIGITS)] * len(texts)
    group: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        if text:
            if group and size + len(text) > _AT_ONCE:
                _fill(out, texts, group)
                group, size = [], 0
            group.append(i)
            size += len(text)
    _fill(out, texts, group)
    return out


def _fill(out: list[str], texts: list[str | None], group: list[int]) -> None:
    if group:
        for i, found in zip(group, _sketch([texts[i] for i in group])):
            out[i] = found


def _batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(fingerprint_texts(texts.tolist()), dtype=str)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text.

    Equal texts have equal fingerprints, in any row, batch or run.  A null or
    empty text has only zeros.  The memory for a text grows with its length.
    """
    return pandas_udf(_batches, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1; null if one is null."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(PLACES - 1)),
        lambda i: F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)),
    )
    return F.size(same) / F.when(a.isNotNull() & b.isNotNull(), F.lit(float(PLACES)))
