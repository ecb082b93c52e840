"""Find benchmark items inside documents, also where some characters differ.

An item of n characters may differ in k = floor(n * error_rate) edits. Cut into k + 1 pieces, at
least one piece is untouched by any k edits. So all pieces are looked up exactly, in one pass over
each text, and the text around a hit is compared with the whole item by Myers' bit-parallel edit
distance. Nothing within the budget is missed, and nothing beyond it is reported.
"""

from __future__ import annotations

import functools
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_or_empty

# Items go to the tasks in blocks of about this many characters; each block is one pass.
BLOCK_CHARS = 1_000_000
# Shorter items must stand in a text as they are, between word boundaries where their script has them.
LEAST_EDITED_CHARS = 20
# Characters of scripts that put no blanks between words, such as Thai, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")


def plain_text(column: str = "text") -> Column:
    """Lower-cased letters and digits, with one blank for each run of anything else."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(column)), r"[^\p{L}\p{N}]+", " "))


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any substring of ``text``, and its first end."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for at, char in enumerate(text, 1):
        equal = places.get(char, 0)
        vertical = equal | minus
        equal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(equal | plus) & full
        down = plus & equal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best[0]:
                best = (score, at)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


@functools.lru_cache(maxsize=2)
def _piece_finder(block: bytes):
    """Items by number with their budgets, and an automaton from each piece to (item, offset)."""
    import ahocorasick

    items, rate = pickle.loads(block)
    pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
    budgets = []
    for number, (_, text) in enumerate(items):
        budget = int(len(text) * rate) if len(text) >= LEAST_EDITED_CHARS else 0
        budgets.append(budget)
        cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces[text[start:end]].append((number, end))
    finder = ahocorasick.Automaton()
    for piece, places in pieces.items():
        finder.add_word(piece, places)
    finder.make_automaton()
    return items, budgets, finder


def _stands_alone(item: str, text: str, start: int) -> bool:
    """Whether ``item``, found at ``start``, is cut off from the words beside it."""
    end = start + len(item)
    before = start == 0 or text[start - 1] == " " or _UNSPACED.match(item[0])
    return bool(before and (end == len(text) or text[end] == " " or _UNSPACED.match(item[-1])))


def leaks_in(text: str, block: bytes) -> list[tuple[int, int, int]]:
    """``(item_id, edits, end)`` of the first match of each item in a plain text."""
    items, budgets, finder = _piece_finder(block)
    found: dict[int, tuple[int, int, int]] = {}
    compared: dict[int, list[int]] = defaultdict(list)
    for last, places in finder.iter(text):
        for number, piece_end in places:
            # Where the item would start if nothing before the piece were inserted or removed.
            start, budget = last + 1 - piece_end, budgets[number]
            # A compared stretch reaches two budgets to either side, so it covers hits one away.
            if number in found or any(abs(start - other) <= budget for other in compared[number][-4:]):
                continue
            item_id, item = items[number]
            if len(item) < LEAST_EDITED_CHARS and not _stands_alone(item, text, start):
                continue
            begin = max(0, start - 2 * budget)
            edits, end = best_match(item, text[begin : max(0, start + len(item) + 2 * budget)])
            compared[number].append(start)
            if edits <= budget:
                found[number] = (item_id, edits, begin + end)
    return sorted(found.values())


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` holds ``doc_id, text``, ``items`` holds ``item_id, text``. Both texts are compared
    as lower-case letters and digits with single blanks, so case, punctuation and line breaks do
    not hide an item. Returns ``doc_id, item_id, edits, item_chars, end_char`` (counted in that
    plain text). Null or empty texts and items match nothing. An item with fewer than
    ``LEAST_EDITED_CHARS`` characters of plain text is found only as it stands, as whole words;
    ``item_chars`` lets a caller leave such items out. Repeated documents are each reported. Other columns are ignored.

    The benchmark is the query set: it goes to the tasks in blocks of bounded size, one pass over
    the documents for each block; documents are neither shuffled nor paired.
    """
    plain = items.select("item_id", plain_text().alias("text")).where(F.length("text") > 0).distinct()
    chars = plain.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    schema = "doc_id long, item_id long, edits int, item_chars int, end_char int"
    texts = docs.select(F.col("doc_id").cast("long"), plain_text().alias("text"))
    found = None
    for number in range(blocks):
        rows = plain.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = pickle.dumps((sorted((r["item_id"], r["text"]) for r in rows), error_rate))
        part = texts.mapInArrow(functools.partial(_search, block=block), schema)
        found = part if found is None else found.unionAll(part)
    return found


def _search(batches: Iterator[pa.RecordBatch], block: bytes) -> Iterator[pa.RecordBatch]:
    items, _, finder = _piece_finder(block)
    sizes = {item_id: len(text) for item_id, text in items}
    for batch in batches:
        rows = []
        if items:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows += [(doc_id, item, edits, sizes[item], end) for item, edits, end in leaks_in(text.as_py(), block)]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        names = ["doc_id", "item_id", "edits", "item_chars", "end_char"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def drop_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """The documents in which no benchmark item is found; rows without a ``doc_id`` stay."""
    return docs.join(find_leaks(docs, items, error_rate).select("doc_id").distinct(), "doc_id", "left_anti")
