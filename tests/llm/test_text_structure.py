"""Runs, conversation repair and language-model scores against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from test_corpus_operators import DOCS, invented_text, odd_rows
from tessera.llm import language_model, repair
from tessera.llm.language_model import score_texts
from tessera.llm.periodic_runs import find_runs, runs_of
from tessera.llm.repair import COSTS, repair_conversations, report_repairs

WORD = r"[^\x20\x09-\x0D]+"


# Periodic runs


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing the words at every distance."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            shorter = any(all(words[start + i] == words[start + i + p] for i in range(size - p)) for p in range(1, period))
            if size >= max(least, repeats * period) and not shorter:
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random, most: int) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(0, most))]
    begin, period = rng.randrange(len(words) + 1), rng.randint(1, 8)
    return [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]


def test_automaton_finds_every_run():
    rng = random.Random(1)
    for _ in range(1500):
        words = [int(w) for w in looping_words(rng, 40)]
        assert sorted(runs_of(words), key=lambda r: (r[0], r[2])) == plain_runs(words, 2, 2), words


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(100 + i, rng.choice([" ", "\n ", "\t"]).join(looping_words(rng, 60)), "a", "x") for i in range(300)] + odd_rows()
    rows += [(900, "a b " * 20_000, None, "x"), (900, "a b " * 20_000, None, "x")]
    found = find_runs(spark.createDataFrame(rows, DOCS).withColumnRenamed("extra", "runs")).collect()
    assert len(found) == len(rows)
    texts = {r[0]: re.findall(WORD, r[1] or "") for r in rows}
    for r in found:
        words = texts[r["doc_id"]]
        if len(words) > 20_000:
            wanted = [(0, 40_000, 2)] if r["doc_id"] == 900 else []
        else:
            wanted = plain_runs(words, 6, 4)
        assert [tuple(run) for run in r["runs"]] == wanted, words
        repeated = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert find_runs(spark.createDataFrame([], DOCS)).count() == 0


# Conversation repair


def cheapest_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[str, int]]]:
    """Least cost, first audit of that cost and the (role, turn) left, by trying all edits from the end."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    never = (10**9, "~", [])
    best = {(len(turns), state): (0, "", []) if state in ("", "a") else never for state in follows}
    for i in range(len(turns), -1, -1):
        for _ in range(4):  # insertions lead from state to state
            for state, roles in follows.items():
                ways = [best.get((i, state), never)]
                for role in roles:
                    if role != "s":
                        cost, audit, kept = best.get((i, role), never)
                        ways.append((cost + 2, "I" + audit, [(role, -1), *kept]))
                    if i < len(turns) and turns[i][1] not in ("blank", "duplicate"):
                        cost, audit, kept = best[i + 1, role]
                        cost += turns[i][1] == "truncated"
                        if turns[i][0][:1] == role:
                            ways.append((cost, "K" + audit, [(turns[i][0], i), *kept]))
                        elif role != "s":
                            ways.append((cost + 2, "R" + audit, [(role, i), *kept]))
                if i < len(turns):
                    cost, audit, kept = best[i + 1, state]
                    ways.append((cost + 3, "D" + audit, kept))
                best[i, state] = min(ways, key=lambda w: w[:2])
    return best[0, ""]


@pytest.mark.parametrize("held_bytes", [32_000_000, 300])  # in memory, and through scratch files
def test_repairs_are_the_cheapest_ones(monkeypatch, held_bytes):
    monkeypatch.setattr(repair, "HELD_BYTES", held_bytes)
    rng = random.Random(3)
    roles, faults = ["user", "assistant", "user", "assistant", "system", " ", "other"], [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(700):
        # Invented conversations, corrupted on purpose.
        talks = [[(rng.choice(roles), rng.choice(faults)) for _ in range(rng.randint(1, 9))] for _ in range(3)]
        rows = [
            {"conv_id": c or None, "turn": i, "role": role, "text": f"t{i}", "fault": fault, "missing": 0, "illegal": False}
            for c, talk in enumerate(talks)
            for i, (role, fault) in enumerate(talk)
        ]
        size = rng.randint(1, 5)
        schema = pa.schema([f for f in repair.EDITS if f.name != "edit"])
        batches = (pa.RecordBatch.from_pylist(rows[i : i + size], schema) for i in range(0, len(rows), size))
        for talk, found in zip(talks, repair._report(repair._repair(batches)), strict=True):
            cost, audit, kept = cheapest_repair(talk)
            assert (found["cost"], found["audit"]) == (cost, audit), talk
            full = {"u": "user", "a": "assistant"}
            text = "\n".join(f"{full.get(role, role)}:{f't{i}' if i >= 0 else ''}" for role, i in kept)
            assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_faults_of_odd_conversations(spark):
    # Invented turns with every fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "user", "Hi?"), (1, 5, "assistant", "Well"), (1, 5, "assistant", " \n"),
        (2, None, "user", "A."), (2, None, None, None), (2, 7, "assistant", "B! \n"), (None, 3, "assistant", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("fault", F.lit(1))
    found = {r["conv_id"]: r for r in report_repairs(turns).collect()}
    one = found[1]
    assert [one[c] for c in repair.COUNTS] == [2, 1, 1, 1, 2, 7] and one["audit"] == "KKDDK"
    assert found[2]["audit"] == "DKK" and found[2]["gaps"] == 0 and found[2]["illegal"] == 1
    assert found[None]["audit"] == "IK" and found[None]["cost"] == COSTS["Insert"]
    edits = repair_conversations(turns).where("conv_id = 2").collect()
    assert [(e["edit"], e["role"], e["text"]) for e in edits] == [("Delete", "", ""), ("Keep", "user", "A."), ("Keep", "assistant", "B! \n")]
    assert report_repairs(turns.limit(0)).count() == 0


# Language model


def tokens_of(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def plain_score(tokens: list[str], counts: Counter, order: int) -> float:
    """Log-probability by the mixing rule, history by history, without an automaton."""
    total, distinct = sum(n for s, n in counts.items() if len(s) == 1), sum(len(s) == 1 for s in counts)

    def chance(history: tuple, word: str) -> float:
        if not history:
            return (counts[(word,)] + 0.5) / (total + 0.5 * (distinct + 1))
        shorter = chance(history[1:], word)
        if not counts[history]:
            return shorter
        rest = float(language_model.left_over(np.array(counts[history])))
        return (1 - rest) * counts[(*history, word)] / counts[history] + rest * shorter

    return sum(math.log10(chance(tuple(tokens[max(0, i - order + 1) : i]), word)) for i, word in enumerate(tokens))


@pytest.mark.parametrize("order,block_bytes", [(1, 6_000_000), (2, 20_000), (3, 20_000), (3, 6_000_000)])
def test_scores_match_the_mixing_rule(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    rows = [(100 + i, invented_text(rng, rng.randint(0, 60)).capitalize(), "a", "x") for i in range(200)] + odd_rows()
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("extra", "score")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, order).collect()}
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        tokens = tokens_of(text)
        if doc_id % 5 != 1:
            counts.update(tuple(tokens[i : i + n]) for n in range(1, order + 1) for i in range(len(tokens) - n + 1))
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r, tokens = found[doc_id], tokens_of(text)
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(counts[(t,)] > 0 for t in tokens)
        assert r["train_tokens"] == sum(n for s, n in counts.items() if len(s) == 1)
        assert r["base_score"] == pytest.approx(plain_score(tokens, counts, 1))
        assert r["score"] == pytest.approx(plain_score(tokens, counts, order))


def test_scores_without_rows_or_training_texts(spark):
    none = spark.createDataFrame([], DOCS)
    assert score_texts(none, F.lit(True)).count() == 0
    docs = spark.createDataFrame([(1, "one two", "a", "x"), (1, "one two", "a", "x")], DOCS)
    found = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert [(r["n_known"], r["train_tokens"], r["score"]) for r in found] == [(0, 0, 0.0)] * 2
