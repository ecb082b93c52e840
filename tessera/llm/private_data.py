"""Find personal data: by format, and by the contexts that known cases teach.

E-mail addresses, IP addresses, card and phone numbers that match their format are certain. They
are the seeds: the words before them become patterns, patterns are scored by how much of what
follows them is known to be personal data, and that score passes to the other identifiers that
follow good patterns. After a few rounds over this graph of patterns and instances, the patterns
that stay reliable mark identifiers whose format alone says too little, such as a local phone
number after "call me on".
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged, text_slices

KINDS = ("email", "ip", "card", "phone")

# Possessive and look-behind forms match what the plain forms match, without retrying inside runs.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# What may be an identifier: a run without blanks that holds a digit or an @, digit groups with
# single blanks between them (card and phone numbers), or an address with colons.
_TOKEN = re.compile(r"[^\s,;:\"'<>=]*[0-9@][^\s,;:\"'<>=]*[^\s.,;:!?\"'<>=)]")
_PLAUSIBLE = {
    "email": re.compile(r"[^@]+@[^@]+|[A-Za-z0-9._-]+[\[({](?:at|AT)[\])}][A-Za-z0-9.\[\](){}-]+"),
    "ip": re.compile(r"[0-9a-fA-F]*(?:\.[0-9a-fA-F]*){3,}"),
    "card": re.compile(r"(?:[0-9][.-]?){12,19}"),
    "phone": re.compile(r"[(+]?(?:[0-9][().-]*){6,15}"),
}
_GROUP = r"[(+]*[0-9][0-9().-]*+(?![^\s,;:\"'<>=!?])"
_GROUPS = re.compile(rf"(?<![^\s,;:\"'<>=]){_GROUP}(?: {_GROUP})+")
_COLONS = re.compile(r"(?<![\w.])[0-9a-fA-F]{0,4}+(?::[0-9a-fA-F]{0,4}+){2,8}(?!\w)")
_DIGITS_OF = {"card": range(12, 20), "phone": range(6, 16)}
CONTEXT_WORDS = 2
CONTEXT_CHARS = 60  # a context is looked for within so many characters before an identifier

_SPAN = "struct<start:int,kind:int,stop:int>"
_CASE = "struct<kind:int,pattern:string,instance:string,seed:boolean,start:int,stop:int>"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Look left and right of each @: the part before it is the whole run of allowed characters."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = max(domain.end() if domain else 0, at + 1)
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of everything that matches its format, by start, then kind."""
    found = [(start, 0, stop) for start, stop in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pattern(text: str, start: int) -> str | None:
    """The last words before ``start``, lower-cased, with the signs between them and it."""
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    words = re.findall(r"[^\W\d_]+[^\w\s]*", before)
    return " ".join(words[-CONTEXT_WORDS:]) if len(words) >= CONTEXT_WORDS else None


def _spaced_numbers(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Numbers written as several groups of digits with single blanks between them.

    A number ends at a full stop. One of seven digits or more also ends before a bracket, a plus, a
    group that could be a number itself, and a single digit; if its last group has hyphens or stops
    inside, before a pair of digits too.
    """
    for run in _GROUPS.finditer(text, start, stop):
        numbers: list[list[re.Match]] = [[]]
        digits = 0
        for group in re.finditer(r"[^ ]+", run.group()):
            own = len(_DIGIT.findall(group.group()))
            last = numbers[-1][-1].group() if numbers[-1] else ""
            least = 3 if re.search(r"[0-9][.-][0-9]", last) else 2
            if last.endswith(".") or (digits >= 7 and (group.group()[0] in "(+" or own >= 7 or own < least)):
                numbers.append([])
                digits = 0
            numbers[-1].append(group)
            digits += own
        for groups in numbers:
            if len(groups) > 1:
                end = groups[-1].start() + len(groups[-1].group().rstrip("().-"))
                yield run.start() + groups[0].start(), run.start() + end


def _colon_addresses(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """IPv6 addresses; a colon after one belongs to the sentence."""
    for m in _COLONS.finditer(text, start, stop):
        found = m.group() if m.group().endswith("::") else m.group().removesuffix(":")
        try:
            ipaddress.IPv6Address(found)
        except ValueError:
            continue
        if _DIGIT.search(found):
            yield m.start(), m.start() + len(found)


def _candidates(text: str, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
    """``(start, kind, stop)`` of what may be an identifier of a kind, by its looks."""
    spaced: dict[str, list[tuple[int, int]]] = {name: [] for name in _DIGITS_OF}
    for begin, end in _spaced_numbers(text, start, stop):
        for name, sizes in _DIGITS_OF.items():
            if len(_DIGIT.findall(text[begin:end])) in sizes:
                spaced[name].append((begin, end))
                yield begin, KINDS.index(name), end
    for begin, end in _colon_addresses(text, start, stop):
        yield begin, KINDS.index("ip"), end
    at = dict.fromkeys(spaced, 0)
    for m in _TOKEN.finditer(text, start, stop):
        for kind, name in enumerate(KINDS):
            if not _PLAUSIBLE[name].fullmatch(m.group()):
                continue
            # A group inside a longer number of the same kind is not a number of its own.
            longer = spaced.get(name, [])
            while longer and at[name] < len(longer) and longer[at[name]][1] <= m.start():
                at[name] += 1
            if not (longer and at[name] < len(longer) and longer[at[name]][0] < m.end()):
                yield m.start(), kind, m.end()


def cases(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds, and other identifiers that may be of a kind, with the pattern before each."""
    found = []
    for start, kind, stop in base:
        if pattern := _pattern(text, start):
            found.append((kind, pattern, text[start:stop].lower(), True, start, stop))
    free, spans = 0, sorted((s, e) for s, _, e in base)
    for start, stop in [*spans, (len(text), len(text))]:
        for begin, kind, end in _candidates(text, free, max(free, start)):
            if pattern := _pattern(text, begin):
                found.append((kind, pattern, text[begin:end].lower(), False, begin, end))
        free = max(free, stop)
    return [dict(zip(("kind", "pattern", "instance", "seed", "start", "stop"), case)) for case in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [
        pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])),
        pa.list_(
            pa.struct(
                [("kind", pa.int32()), ("pattern", pa.string()), ("instance", pa.string()), ("seed", pa.bool_()), ("start", pa.int32()), ("stop", pa.int32())]
            )
        ),
    ]
    for batch in batches:
        for rows in text_slices(batch, "text"):
            spans, contexts = [], []
            for text in rows.column("text").fill_null("").to_pylist():
                base = base_spans(text)
                spans.append([{"start": s, "kind": k, "stop": e} for s, k, e in base])
                contexts.append(cases(text, base) if base or _DIGIT.search(text) or "@" in text else [])
            columns = [rows.column("doc_id"), pa.array(spans, types[0]), pa.array(contexts, types[1])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "cases"])


def reliable_patterns(found: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    """Patterns ``kind, pattern`` that mostly precede personal data of one kind.

    ``found`` holds ``kind, pattern, instance, seed``. Each distinct instance counts once for a
    pattern, so copies of a document add nothing. A seed has confidence 1; another instance has
    the mean score of the patterns it follows. A pattern's score is the mean confidence of its
    instances, with two unknown ones added so that rare patterns start low.
    """
    edges = found.groupBy("kind", "pattern", "instance").agg(F.max("seed").alias("seed"))
    edges = edges.withColumn("confidence", F.col("seed").cast("double"))
    scores = None
    for _ in range(rounds):
        scores = edges.groupBy("kind", "pattern").agg(
            (F.sum("confidence") / (F.count(F.lit(1)) + 2)).alias("score"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        scores = scores.where(F.col("seeds") > 0)
        known = edges.join(scores.select("kind", "pattern", "score"), ["kind", "pattern"])
        passed = known.groupBy("kind", "instance").agg(F.avg("score").alias("passed"))
        edges = edges.join(passed, ["kind", "instance"], "left").select(
            "kind", "pattern", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("passed", F.lit(0.0))).alias("confidence")
        )
    return scores.where((F.col("score") >= least_score) & (F.col("seeds") >= least_seeds)).select("kind", "pattern")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = F.array(*[F.lit(k) for k in KINDS])
    one = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["stop"]))
    return F.array_join(one, ",")


def find_private_data(docs: DataFrame, rounds: int = 3, least_score: float = 0.7, least_seeds: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, base, spans``.

    ``base`` lists the spans found by format, ``spans`` these and the ones found by context, each
    as ``start, kind, stop`` in code points, ``stop`` exclusive, ``kind`` as a place in ``KINDS``,
    ordered by start, then kind. Within a kind, format spans are the leftmost that do not
    overlap. Context spans never touch format spans. A pattern counts from ``least_seeds``
    distinct seeds and a score of ``least_score``. Null texts are empty and have no spans;
    repeated rows stay; other columns are ignored.

    Whole texts are read once. Only identifiers and the words before them are kept and joined.
    """
    scanned = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, base array<{_SPAN}>, cases array<{_CASE}>")
    scanned = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "private-data")
    found = scanned.select("row", F.explode("cases").alias("case")).select("row", "case.*")
    patterns = reliable_patterns(found, rounds, least_score, least_seeds)
    more = found.where("not seed").join(patterns, ["kind", "pattern"])
    # Where several kinds claim one identifier, the first kind keeps it.
    more = more.groupBy("row", "start", "stop").agg(F.min("kind").alias("kind"))
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("more"))
    none = F.array().cast(f"array<{_SPAN}>")
    return scanned.join(more, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", none))).alias("spans")
    )
