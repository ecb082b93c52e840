"""Find stretches of text that repeat with a short period, such as loops of a text generator.

A run is a stretch of consecutive words with smallest period q, several periods long, that no
neighbouring word extends. Runs are found while a suffix automaton takes in the words one by one.
Every node of its suffix-link tree stands for some suffixes of what has been read; the tree is cut
into paths whose suffixes all occurred last at the same place. A new word recolours the path from
its node to the root, and each piece of an older colour tells how far back those suffixes stood
before. Where that distance lies within the lengths of the piece, the two occurrences touch: a
square ends here. Squares of one period and one beginning make up a run. The paths are splay trees
(a link-cut tree), so a word costs amortised logarithmic time however deep the tree is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.common import text_slices
from tessera.llm.sketches import mix
from tessera.llm.words import CodedWords, code_words

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class _Paths:
    """Root paths of a growing tree, each a splay tree ordered by depth (0 is no node).

    ``seen`` holds, at the root of each splay tree, where the suffixes of the whole path ended last.
    """

    def __init__(self) -> None:
        self.up, self.left, self.right, self.seen = [0, 0], [0, 0], [0, 0], [0, -1]

    def add(self, above: int, seen: int) -> None:
        """A new node below ``above``, a path of its own."""
        for column, value in ((self.up, above), (self.left, 0), (self.right, 0), (self.seen, seen)):
            column.append(value)

    def add_above(self, node: int, new: int) -> None:
        """Put the node ``new`` between ``node`` and the one above it, on the path of ``node``."""
        self.splay(node)
        self.add(node, 0)
        above = self.left[node]
        self.left[new], self.left[node] = above, new
        if above:
            self.up[above] = new

    def _rotate(self, x: int, parent: int) -> None:
        up, left, right = self.up, self.left, self.right
        grand = up[parent]
        if left[parent] == x:
            inner = left[parent] = right[x]
            right[x] = parent
        else:
            inner = right[parent] = left[x]
            left[x] = parent
        if inner:
            up[inner] = parent
        up[parent], up[x] = x, grand
        if grand:
            if left[grand] == parent:
                left[grand] = x
            elif right[grand] == parent:
                right[grand] = x

    def splay(self, x: int) -> None:
        """Bring ``x`` to the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        while parent and (left[parent] == x or right[parent] == x):
            grand = up[parent]
            top = parent
            if grand and (left[grand] == parent or right[grand] == parent):
                top = grand
                straight = (left[grand] == parent) == (left[parent] == x)
                self._rotate(*((parent, grand) if straight else (x, parent)))
                parent = up[x]
            self._rotate(x, parent)
            self.seen[x] = self.seen[top]
            parent = up[x]


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least two periods in a row of word numbers."""
    paths = _Paths()
    up, right, seen = paths.up, paths.right, paths.seen
    link, length, arcs = [0, 0], [0, 0], [{}, {}]
    ends: dict[tuple[int, int], int] = {}
    last = 1
    for at, word in enumerate(words):
        new, state = len(link), last
        last = new
        while state and word not in arcs[state]:
            arcs[state][word] = new
            state = link[state]
        suffix = arcs[state][word] if state else 1
        link.append(suffix)
        length.append(at + 1)
        arcs.append({})
        paths.add(suffix, at)
        if state and length[suffix] != length[state] + 1:
            part = new + 1  # the suffixes of that node which the new word keeps apart from the rest
            link.append(link[suffix])
            length.append(length[state] + 1)
            arcs.append(dict(arcs[suffix]))
            paths.add_above(suffix, part)
            link[suffix] = link[new] = up[new] = part
            while state and arcs[state].get(word) == suffix:
                arcs[state][word] = part
                state = link[state]
        below, node = 0, new
        while node:
            paths.splay(node)
            distance, longest = at - seen[node], length[node]
            if length[up[node]] < distance <= longest:
                ends[at + 1 - distance - longest, distance] = at
            if right[node]:
                seen[right[node]] = seen[node]
            right[node] = below
            below, node = node, up[node]
        seen[below] = at
    return [(start, end + 1 - start, period) for (start, period), end in ends.items()]


def _stretches(words: CodedWords, repeats: int) -> list[tuple[int, int]]:
    """Where runs of ``repeats`` periods can be: a list of stretches that hold all of them.

    Past its first period, every three words of a run stood in the text before, at most a period
    back. Word triples that did not, or only farther back than the stretch around them allows,
    are left out, over and over until none is. Equal hashes of different triples only let more in.
    """
    codes, edges = words.codes.astype(np.uint64), words.edges
    count = len(codes)
    if count < 4:
        return []
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    places = np.arange(count - 2)
    places = places[owner[:-2] == owner[2:]]
    bits = np.uint64(count.bit_length())
    names = mix(sum(c * f for c, f in zip((codes[places], codes[places + 1], codes[places + 2], owner[places].astype(np.uint64)), _FACTORS)))
    keys = np.sort((names >> bits << bits) | places.astype(np.uint64))
    same = keys[1:] >> bits == keys[:-1] >> bits
    low = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places = low[1:][same]
    back = places - low[:-1][same]
    order = np.argsort(places)
    places, back = places[order], back[order]
    while len(places):
        begins = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (owner[places[1:]] != owner[places[:-1]])))
        sizes = np.diff(np.append(begins, len(places)))
        most = (sizes + 2) // (repeats - 1)  # the longest period that a run in there can have
        near = back <= np.repeat(most, sizes)
        if near.all():
            first = np.maximum(places[begins] - most, edges[owner[places[begins]]])
            last = places[begins + sizes - 1] + 3
            merged: list[tuple[int, int]] = []
            for start, end, text in zip(first.tolist(), last.tolist(), owner[last - 1].tolist()):
                if merged and start < merged[-1][1] and owner[merged[-1][1] - 1] == text:
                    start, end = min(start, merged[-1][0]), max(end, merged.pop()[1])
                merged.append((start, end))
            return merged
        places, back = places[near], back[near]
    return []


def _search(texts: pa.Array, least_words: int, repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repeated words."""
    words = code_words(texts)
    count = len(words.codes)
    found = []
    for first, last in _stretches(words, repeats):
        for start, length, period in runs_of(words.codes[first:last].tolist()):
            if length >= max(least_words, repeats * period):
                found.append((first + start, period, length))
    runs = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
    owner = np.searchsorted(words.edges, runs[:, 0], side="right") - 1
    fields = [runs[:, 0] - words.edges[owner], runs[:, 2], runs[:, 1]]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_RUNS.value_type)))
    # Count the runs that drop each word: those begun by then, less those ended.
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 1], 1)
    np.add.at(change, runs[:, 0] + runs[:, 2], -1)
    keep = np.cumsum(change)[:count] == 0
    sizes = np.diff(words.offsets)
    kept_bytes = np.repeat(keep, sizes)
    # The last kept word of a text goes without its blank.
    numbers = np.flatnonzero(keep)
    edges = np.searchsorted(numbers, words.edges)
    closing = numbers[edges[1:][edges[1:] > edges[:-1]] - 1]
    kept_bytes[words.offsets[closing + 1] - 1] = False
    written = np.concatenate([[0], np.cumsum(kept_bytes)])[words.offsets[words.edges]]
    tidy = pa.py_buffer(words.tidy[kept_bytes])
    return listed, pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(written.astype(np.int64)), tidy]).cast(pa.string())


def find_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` (in words) and
    ``period`` of each run of at least ``least_words`` words and ``repeats`` periods, by start, then
    period. ``collapsed`` is the text without the words that a run repeats, those after its first
    period, with single blanks between words. Null, empty and blank texts have no runs and collapse
    to the empty text. Repeated rows stay. ``text`` itself is dropped; existing columns that bear an
    added name are replaced. ``least_words`` must be 6 or more, ``repeats`` 2 or more.

    Each text is searched whole, in the task that reads it; nothing is shuffled. The automaton is
    built only for stretches in which word triples repeat at close range.
    """
    if least_words < 6 or repeats < 2:
        raise ValueError("runs need at least 6 words and 2 periods")
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed", text)]
    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                columns = [rows.column(i) for i in range(rows.num_columns - 1)]
                added = _search(rows.column("_text"), least_words, repeats)
                yield pa.RecordBatch.from_arrays([*columns, *added], names=[*rows.schema.names[:-1], "runs", "collapsed"])

    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).alias("_text"))
    return rows.mapInArrow(search, StructType([*kept, StructField("runs", ArrayType(run)), StructField("collapsed", StringType())]))
