"""Words of whole batches of texts as numbers, without a Python string per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class CodedWords(NamedTuple):
    """The words of several texts, text after text.

    ``codes`` numbers the distinct words, ``edges`` tells where each text begins in it (and where
    the last one ends). ``tidy`` holds the bytes of all words, each with one blank after it, and
    ``offsets`` where each word begins in them. ``distinct`` lists the distinct words by number,
    also with their blank.
    """

    codes: np.ndarray
    edges: np.ndarray
    tidy: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def code_words(texts: pa.Array, lower: bool = False) -> CodedWords:
    """Number the words of ``texts``; null texts have none.

    Words are runs of anything but blank, tab, line breaks, vertical tab and form feed. With
    ``lower``, A-Z count as a-z.
    """
    kind = pa.large_string()
    closed = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar(" ", kind))
    _, ends, data = closed.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if len(closed) else np.empty(0, dtype=np.uint8)
    blank = _BLANK[raw]
    closes = blank.copy()  # the first blank after each word
    closes[:1] = False
    closes[1:] &= ~blank[:-1]
    tidy = raw[closes | ~blank]
    word_ends = np.flatnonzero(closes)
    edges = np.searchsorted(word_ends, ends - ends[0]) if len(closed) else np.zeros(1, dtype=np.int64)
    last = _BLANK[tidy]
    tidy[last] = 32
    if lower:
        tidy += np.uint8(32) * ((tidy >= 65) & (tidy <= 90))
    offsets = np.concatenate([[0], np.flatnonzero(last) + 1]).astype(np.int64)
    words = pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(tidy)]).dictionary_encode()
    return CodedWords(words.indices.to_numpy(zero_copy_only=False), edges, tidy, offsets, words.dictionary)
