"""Score texts with an n-gram language model that grows with its corpus.

The model is a weighted backoff automaton. Every word sequence seen in training, shorter than the
order of the model, is a state. An arc leads from it over each word that followed it in training and
bears that word's log-probability; a failure arc leads to the state without the first word and bears
the share left to words that did not follow. A text is read once from left to right: the state is
carried from word to word and the weights of the arcs taken are summed.

The counts of a large corpus fit into no single task. Documents are dealt to blocks of bounded size.
A block asks for the counts of the sequences that occur in it, each from the task that adds up
its share of all sequences, and builds the part of the automaton that its own texts pass through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.llm.common import text_or_empty, text_slices
from tessera.llm.sketches import mix
from tessera.llm.words import code_words

# Bytes of text whose part of the automaton a task holds at once.
BLOCK_BYTES = 6_000_000

_NEXT = np.uint64(0x9E3779B97F4A7C15)
_END = np.array([0x2545F4914F6CDD1D], dtype=np.uint64)
_FRAGMENT = "block long, order int, shard long, keys binary, counts binary"
_TOTALS = "block long, order int, shard long, counts binary, tokens long, distinct long"


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, for compression."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def token_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every token of every text, and where each text begins in them.

    Tokens are the words, A-Z in lower case, and one end after them.
    """
    words = code_words(texts, lower=True)
    names = np.append(pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False), _END)
    codes = np.full(len(words.codes) + len(texts), len(names) - 1)
    codes[np.arange(len(words.codes)) + np.repeat(np.arange(len(texts)), np.diff(words.edges))] = words.codes
    return names[codes], words.edges + np.arange(len(texts) + 1)


def _sequences(names: np.ndarray, edges: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1 to ``order``: the places at which a sequence of that length ends, and its name."""
    place = np.arange(len(names)) - np.repeat(edges[:-1], np.diff(edges))
    found = [(np.arange(len(names)), names)]
    whole = names
    for length in range(2, order + 1):
        whole = np.append(names[:1], mix(whole[:-1] * _NEXT + names[1:]))
        ends = np.flatnonzero(place >= length - 1)
        found.append((ends, whole[ends]))
    return found


def _ask(rows: pa.RecordBatch, block: int, order: int, shards: int) -> pa.Table:
    """The sequences in ``rows``, with their counts in training texts, cut up by shard."""
    names, edges = token_names(rows.column("text"))
    learnt = np.repeat(rows.column("learnt").to_numpy(zero_copy_only=False), np.diff(edges))
    fragments = []
    for length, (ends, sequences) in enumerate(_sequences(names, edges, order), 1):
        keys, which = np.unique(sequences, return_inverse=True)
        counts = np.bincount(which[learnt[ends]], minlength=len(keys))
        shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                fragments.append((block, length, int(shard[a]), _pack(keys[a:b]), _pack(counts[a:b])))
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*fragments)) or [[]] * 5, _types(_FRAGMENT))], names=_names(_FRAGMENT))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return [kinds[field.split()[1]] for field in schema.split(", ")]


def _add_up(fragments: pa.Table) -> pa.Table:
    """Answer every fragment of one shard with the total counts of its sequences.

    The first answer also bears how many tokens the shard has and how many sequences are in training.
    """
    keys = [_unpack(k) for k in fragments.column("keys").to_pylist()]
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(c) for c in fragments.column("counts").to_pylist()])
    totals = np.bincount(which, weights=counts.astype(np.float64), minlength=len(found)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(totals[which[end - len(k) : end]]) for k, end in zip(keys, ends.tolist())]
    none = [0] * (len(keys) - 1)
    columns = [*[fragments.column(c) for c in ("block", "order", "shard")], answers, [int(totals.sum()), *none], [int((totals > 0).sum()), *none]]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, t) for c, t in zip(columns, _types(_TOTALS))], names=_names(_TOTALS))


def left_over(count: np.ndarray) -> np.ndarray:
    """The share of probability that a sequence seen ``count`` times leaves to words that did not follow it."""
    return 1 / (1 + 0.1 * count**0.25)


class Automaton:
    """The part of the backoff automaton that the texts of one block can reach.

    ``counts`` holds, for each length, the training counts of the distinct sequences of the block in
    the order of their names; ``tokens`` and ``distinct`` are those of all training texts. The share of a
    count in that of its history is mixed with the probability under the shorter history, so the
    probabilities after any history add up to one. State 0 has no history and an arc for every word.
    """

    def __init__(self, names: np.ndarray, edges: np.ndarray, counts: list[np.ndarray], tokens: int, distinct: int) -> None:
        order = len(counts)
        self.edges = edges
        arcs, weights, targets = [], [], []
        fail, back = [np.zeros(1, dtype=np.int64)], [np.zeros(1)]
        ending = np.zeros((order, len(names)), dtype=np.int64)  # the sequence of each length that ends at a token
        states = np.zeros(1, dtype=np.int64)
        for length, (ends, sequences) in enumerate(_sequences(names, edges, order), 1):
            which = np.unique(sequences, return_inverse=True)[1]
            ending[length - 1, ends] = which
            count = counts[length - 1]
            known = count > 0
            end = np.empty(len(count), dtype=np.int64)
            end[which] = ends
            if length == 1:
                self.words, self.count = which, count
                chance = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
                arcs.append(np.arange(len(count)))
                taken = np.ones(len(count), dtype=bool)
                suffix_states = np.zeros(len(count), dtype=np.int64)
            else:
                suffix, history = ending[length - 2, end], ending[length - 2, end - 1]
                seen = np.maximum(before[history], 1)
                chance = (1 - left_over(seen)) * count / seen + left_over(seen) * chance[suffix]
                arcs.append((states[history] * len(self.count) + self.words[end])[known])
                taken, suffix_states = known, states[suffix]
            if length < order:  # these sequences are states themselves
                states = np.where(known, sum(map(len, fail)) + np.cumsum(known) - 1, 0)
                fail.append(suffix_states[known])
                back.append(np.log10(left_over(count[known])))
            else:
                states = suffix_states
            weights.append(np.log10(chance[taken]))
            targets.append(states[taken])
            before = count
        self.fail, self.back, self.word_weights = np.concatenate(fail), np.concatenate(back), weights[0]
        keys = np.concatenate(arcs)
        by_key = np.argsort(keys)
        self.arcs = np.append(keys[by_key], np.iinfo(np.int64).max)
        self.weights, self.targets = np.concatenate(weights)[by_key], np.concatenate(targets)[by_key]

    def read(self) -> np.ndarray:
        """The log-probability (base 10) of every text, all read side by side from left to right."""
        sizes = np.diff(self.edges)
        longest_first = np.argsort(-sizes, kind="stable")
        begins = self.edges[:-1][longest_first]
        reading = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max()))  # texts longer than each place
        state, total = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes))
        width = len(self.count)
        for place, texts in enumerate(reading.tolist()):
            word, now = self.words[begins[:texts] + place], state[:texts]
            while True:
                keys = now * width + word
                arc = np.searchsorted(self.arcs, keys)
                missed = self.arcs[arc] != keys
                if not missed.any():
                    break
                total[:texts] += np.where(missed, self.back[now], 0.0)
                now = np.where(missed, self.fail[now], now)
            total[:texts] += self.weights[arc]
            state[:texts] = self.targets[arc]
        scores = np.empty(len(sizes))
        scores[longest_first] = total
        return scores


def _score(texts: pa.Table, answers: pa.Table, order: int, tokens: int, distinct: int) -> pa.Table:
    """Score the texts of one block with the counts that it got."""
    texts = texts.combine_chunks().to_batches()[0]
    names, edges = token_names(texts.column("text"))
    answers = answers.sort_by([("order", "ascending"), ("shard", "ascending")])
    lengths = answers.column("order").to_numpy()
    packed = answers.column("counts").to_pylist()
    counts = [
        np.concatenate([np.empty(0, np.uint64), *[_unpack(p) for p, n in zip(packed, lengths) if n == length]]).astype(np.int64)
        for length in range(1, order + 1)
    ]
    model = Automaton(names, edges, counts, tokens, distinct)
    known = np.concatenate([[0], np.cumsum(model.count[model.words] > 0)])[edges]
    added = {
        "n_tokens": np.diff(edges),
        "n_known": np.diff(known),
        "base_score": np.add.reduceat(model.word_weights[model.words], edges[:-1]),
        "score": model.read(),
    }
    kept = texts.select([n for n in texts.schema.names if n not in ("text", "learnt", "block")])
    return pa.table([*kept.columns, *[pa.array(c) for c in added.values()]], names=[*kept.schema.names, *added])


def score_texts(docs: DataFrame, learn_from: Column, order: int = 2) -> DataFrame:
    """Score every text with a model of its words learnt from the rows where ``learn_from`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and ``score`` (log10 probability under
    the model of ``order`` words). A null text is empty and has only its end; a null ``learn_from`` is
    false. Repeated rows stay and count each time in training. ``text`` is dropped; existing columns that
    bear an added name are replaced. Without training texts all words are equally unknown.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [f for f in docs.schema.fields if f.name not in [*added, "text", "learnt", "block"]]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], text_or_empty().alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(blocks)))

    def ask_for_words(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield from _ask(part, 0, 1, blocks).to_batches()

    words = rows.where("learnt").select("text", "learnt").mapInArrow(ask_for_words, _FRAGMENT)
    sums = words.groupBy("order", "shard").applyInArrow(_add_up, _TOTALS).agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = (n or 0 for n in sums)

    def ask(texts: pa.Table) -> pa.Table:
        return _ask(texts.combine_chunks().to_batches()[0], texts.column("block")[0].as_py(), order, blocks)

    answers = dealt.groupBy("block").applyInArrow(ask, _FRAGMENT).groupBy("order", "shard").applyInArrow(_add_up, _TOTALS)
    numbers = [StructField(n, LongType()) for n in ("n_tokens", "n_known")] + [StructField(n, DoubleType()) for n in ("base_score", "score")]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        return _score(texts, counts, order, tokens, distinct)

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, StructType([*kept, *numbers]))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
