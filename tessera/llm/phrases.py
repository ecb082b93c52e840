"""Fingerprints of texts from locally consistent parsing.

A text is cut into short phrases at places that depend only on a few neighbouring characters,
every phrase gets a name made from its content, and the row of names is parsed again in the same
way, up to one name for the whole text. Equal passages are therefore cut alike wherever they
stand, and share all names but those near their ends. The cuts come from deterministic coin
tossing: a symbol's label tells at which bit it first differs from its left neighbour and what it
has there; a few rounds leave six labels, no two neighbours alike, and phrases start at maxima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tessera.llm.sketches import mix

# Names kept of each text, the smallest of all; the share of names in common is estimated on them.
KEPT = 48
# Phrases of this level (about nine characters) and above count for likeness.
FIRST_LEVEL = 2
_SLICE_CHARS = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.cumprod(np.full(64, _ODD), dtype=np.uint64)


def _toss(labels: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit at which two labels differ, plus the own bit there."""
    differ = labels ^ before
    lowest = differ & (~differ + labels.dtype.type(1))
    bit = np.bitwise_count(lowest - labels.dtype.type(1)).astype(np.uint8)
    return np.where(lowest == 0, np.uint8(0), 2 * bit + ((labels & lowest) != 0)).astype(np.uint8)


def _starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start in a row of names; ``first`` marks the first name of each text."""
    labels: np.ndarray = names
    for _ in range(4):  # 64 bits to labels below 128, 14, 8 and 6
        before = np.roll(labels, 1)
        before[first] = ~labels[first]
        labels = _toss(labels, before)
    left, right = np.roll(labels, 1), np.roll(labels, -1)
    right[np.roll(first, -1)] = 255
    return first | ((labels > left) & (labels >= right))


def _group(values: np.ndarray, begins: np.ndarray, salt: int) -> np.ndarray:
    """One name for each run of ``values`` from one of ``begins`` to the next; runs of one keep theirs."""
    sizes = np.diff(np.append(begins, len(values)))
    place = np.arange(len(values)) - np.repeat(begins, sizes)
    summed = np.add.reduceat(values * _PLACES[place & 63] + (place >> 6).astype(np.uint64), begins)
    return np.where(sizes == 1, values[begins], mix(summed + sizes.astype(np.uint64) * _ODD + np.uint64(salt)))


def parse(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Parse non-empty texts side by side.

    Returns the name of each whole text and, for every level from ``FIRST_LEVEL`` on, the names
    with the number of their text.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names = mix(codes.astype(np.uint64) + _ODD)
    levels = []
    level = 0
    while True:
        first = np.append(True, owner[1:] != owner[:-1])
        if level >= FIRST_LEVEL or first.all():
            levels.append((names, owner))
        if first.all():
            return names, levels
        # Runs of one name become one, so that neighbours differ.
        begins = np.flatnonzero(first | np.append(True, names[1:] != names[:-1]))
        run = np.diff(np.append(begins, len(names))).astype(np.uint64)
        names = np.where(run == 1, names[begins], mix(names[begins] + run * _ODD))
        owner, first = owner[begins], first[begins]
        begins = np.flatnonzero(_starts(names, first))
        names, owner = _group(names, begins, level), owner[begins]
        level += 1


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its name and its smallest phrase names, in hexadecimal."""
    out = [""] * len(texts)
    group: list[int] = []
    size = 0
    filled = [i for i, t in enumerate(texts) if t]
    for i in filled:
        group.append(i)
        size += len(texts[i])
        if size >= _SLICE_CHARS or i == filled[-1]:
            roots, levels = parse([texts[j] for j in group])
            names = np.concatenate([mix(n) >> np.uint64(32) for n, _ in levels])
            owner = np.concatenate([o for _, o in levels]).astype(np.uint64)
            keys = np.sort((owner << np.uint64(32)) | names)
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
            edges = np.searchsorted(keys >> np.uint64(32), np.arange(len(group) + 1))
            small = keys.astype(np.uint32).astype(">u4")
            for k, j in enumerate(group):
                out[j] = f"{int(roots[k]):016x}" + small[edges[k] : min(edges[k + 1], edges[k] + KEPT)].tobytes().hex()
            group, size = [], 0
    return out


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1.

    It is twice the common phrases over the sum of both texts' phrases; 1 for equal texts.
    """
    if a == b:
        return 1.0
    ours, theirs = (np.frombuffer(bytes.fromhex(x[16:]), dtype=">u4") for x in (a, b))
    if not len(ours) or not len(theirs):
        return 0.0
    union = np.union1d(ours, theirs)[:KEPT]
    common = np.isin(union, ours) & np.isin(union, theirs)
    shared = common.sum() / len(union)
    return float(2 * shared / (1 + shared))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column. Null is the empty text, whose fingerprint is empty."""
    return pd.Series(fingerprints(text.fillna("").tolist()), index=text.index)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two fingerprint columns; null counts as the empty text's."""
    return pd.Series([likeness(x, y) for x, y in zip(a.fillna(""), b.fillna(""))], index=a.index, dtype="float64")
