"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.archive import read_archive, write_archive
from tessera.llm.chat import format_conversations, parse_conversations
from tessera.llm.common import staged
from tessera.llm.components import connected_components
from tessera.llm.leaks import best_match, drop_leaks, find_leaks
from tessera.llm.mixing import plan_mix, repeating_weights, training_order
from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicates, similar_in_block
from tessera.llm.phrases import fingerprints, likeness
from tessera.llm.pieces import encode_ids, load_tokenizer
from tessera.llm.private_data import KINDS, base_spans, find_private_data
from tessera.llm.queries import mix_sources, personal_data
from tessera.llm.token_counts import count_texts, count_tokens
from tessera.llm.token_files import encode_texts, read_tokens, token_index, write_tokens
from tessera.llm.toxicity import fit_model, score_toxicity, spread_pieces, train_toxicity

DOCS = "doc_id long, text string, source string, extra string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sal", "von", "qui") for b in ("n", "lo", "ster", "da", "p")]


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very short and very long texts, repeated rows and a null source."""
    long_text = invented_text(random.Random(5), 30_000)
    return [
        (1, None, "a", "x"), (2, "", "a", None), (3, " \n\t", None, "x"), (4, "One", "b", "x"), (5, long_text, "b", "x"),
        (6, long_text, "c", "x"), (7, "same words here now and then", "a", "x"), (8, "same words here now and then", "a", "x"),
        (9, "é" * 300 + " <|endoftext|>  x", None, "x"),
    ]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Web archive


def test_archive_restores_records_and_stores_payloads_once(spark):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a", page), (1, "http://b", page), (2, None, "tiny"), (5, "http://c\r\nX: y", "tiny"), (4, "d", None), (6, "e", page)]
    path = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    found = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    for page_id, _, html in rows:
        body = (html or "").encode()
        r = found[page_id]
        assert bytes(r["payload"]) == body and r["payload_bytes"] == len(body)
        assert r["payload_digest"] == hashlib.sha256(body).hexdigest()
        own = b"" if r["record_type"] == "revisit" else body
        assert bytes(r["record"]) == r["header"].encode() + own + b"\r\n\r\n"
        assert f"Content-Length: {len(own)}\r\n" in r["header"]
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {3: 1, 6: 1}
    assert {i: r["url"] for i, r in found.items()} == {i: url for i, url, _ in rows}


def test_archived_records_follow_the_format(spark):
    # Invented pages; repeated rows, an extra column and urls that could break a header.
    urls = ["http://a/%0A", "http://b\nWARC-Type: x", " ", "", None, "http://é"]
    rows = [(i, url, "y" * 150, "x") for i, url in enumerate(urls)] + [(0, "http://a/%0A", "y" * 150, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, header string")
    found = read_archive(spark, write_archive(pages, written=dt.datetime(2024, 5, 6, 7, 8, 9))).collect()
    assert len(found) == len(rows) and all(r["url"] == (urls[r["page_id"]] or None) for r in found)
    for r in found:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= fields.keys()
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z" and ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"


def test_archive_notices_damaged_payloads_and_takes_no_pages(spark):
    path = write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"))
    # Deliberately wrong bytes under another payload's digest, made up for the test.
    digest = hashlib.sha256(b"text").hexdigest()
    spark.createDataFrame([(digest, bytearray(b"other"))], "payload_digest string, payload binary").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, path).collect()
    empty = write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archive(spark, empty).count() == 0


# Chat formatting


def test_chats_read_back_exactly(spark):
    # Invented turns, some of them made to look like control strings.
    rows = [
        (1, 2, "assistant", "fine <|end|>"), (1, 0, "user", "hello <|turn|>user<|text|>"), (1, 1, "user", "again <\\|more|>"),
        (1, 3, "assistant", "and <"), (1, 4, "assistant", "| more\n"), (2, 0, None, None), (3, None, "assistant", ""), (3, 1, "user", "x"),
    ]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in parse_conversations(formatted).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [(r[2], r[3]) for r in sorted(rows[:5], key=lambda r: r[1])]
    assert found[1]["loss_texts"] == ["fine <|end|>", "and <", "| more\n"]
    assert found[1]["formatted"].count("<|turn|>") == 2
    assert [(t["role"], t["text"]) for t in found[2]["turns"]] == [("", "")]
    assert found[3]["loss_texts"] == [""] and len(found[3]["turns"]) == 2


# Mixing


def test_mix_meets_targets_and_caps(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, invented_text(rng, rng.randint(0, 40)), rng.choice("aaaaabc"), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS).unionAll(odd_docs)
    planned = plan_mix(docs, repeating_weights(docs, (5, 2, 1))).toPandas()
    by_source = planned.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 0.5
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert (planned["taken"] <= 2 * planned["size"]).all() and (by_source["target"] <= 2 * by_source["size"]).all()
    again = plan_mix(docs.repartition(7), repeating_weights(docs, (5, 2, 1))).toPandas()
    assert sorted(zip(planned["doc_id"], planned["taken"])) == sorted(zip(again["doc_id"], again["taken"]))
    assert plan_mix(no_docs, repeating_weights(no_docs, (5, 2, 1))).count() == 0


def test_mixed_documents_have_their_places_in_training_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, invented_text(rng, rng.randint(0, 20)), rng.choice(["a", "b", "c", None]), "x") for i in range(200)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = mix_sources(spark, str(tmp_path)).collect()
    uses = sorted((position, r["doc_id"]) for r in found for position in r["positions"])
    placed = {place: r["doc_id"] for r in found for place in r["places"]}
    assert len(found) == 200 and any(r["places"] == [] for r in found)
    assert [placed[n] for n in range(1, len(uses) + 1)] == [doc for _, doc in uses] and len(placed) == len(uses)


def test_mix_follows_a_changing_schedule(spark):
    docs = spark.createDataFrame([(i, "a b c d", "ab"[i % 2], "x") for i in range(400)], DOCS)
    schedule = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 0.0), ("b", 0, 0.0), ("b", 1, 1.0)], "source string, step int, weight double")
    rows = training_order(plan_mix(docs, schedule, share=1.0, max_passes=1.0)).select("source", "position").collect()
    assert len(rows) == 400 and [r["position"] for r in rows] == sorted(r["position"] for r in rows)
    assert all((r["source"] == "a") == (r["position"] < 0.5) for r in rows)


# Tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_match_the_tokenizer(name):
    rng = random.Random(7)
    signs = ["a", "Bc", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "1", "23", ".", ",", "é", "é", " ", "　", "\x1c", "日本", "<|endoftext|>", "!?", " "]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(1500)] + ["", None]
    ids = [encode_ids(load_tokenizer(tokenizer_path(name)), t or "") for t in texts]
    assert count_texts(pa.array(texts), tokenizer_path(name)).tolist() == [len(i) for i in ids]
    assert encode_texts(pa.array(texts), tokenizer_path(name), 2).to_pylist() == [i + [2] for i in ids]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_at_the_end_stays_with_its_text(name):
    rng = random.Random(17)
    blanks = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " \n", "\n ", "\x0b", "\x0c", "\u00a0", "\u3000"]
    texts = [rng.choice(["Hello", "a b", "x.", "", "12"]) + "".join(rng.choice(blanks) for _ in range(rng.randint(0, 3))) for _ in range(2000)]
    ids = [encode_ids(load_tokenizer(tokenizer_path(name)), t) for t in texts]
    for size in (1, 2, 2000):
        for start in range(0, len(texts) if size == 2000 else 200, size):
            batch, wanted = pa.array(texts[start : start + size]), ids[start : start + size]
            assert count_texts(batch, tokenizer_path(name)).tolist() == [len(i) for i in wanted]
            assert encode_texts(batch, tokenizer_path(name), None).to_pylist() == wanted


def test_token_files_and_counts_take_odd_rows(spark, odd_docs, no_docs):
    path = write_tokens(odd_docs, tokenizer_path("word_bpe_49k.json"))
    rows = token_index(spark, path).orderBy("row").collect()
    assert [r["doc_id"] for r in rows] == list(range(1, 10)) and [r["n_tokens"] for r in rows[:3]] == [1, 1, 1]
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows[:-1]]]).tolist()
    assert read_tokens(spark, path).where("doc_id = 1").first()["tokens"] == [2]
    counted = count_tokens(odd_docs.withColumnRenamed("extra", "n_tokens"), tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: r["over_limit"] for r in counted if r["over_limit"]}.keys() == {5, 6}
    assert token_index(spark, write_tokens(no_docs, tokenizer_path("word_bpe_49k.json"))).count() == 0
    assert count_tokens(no_docs, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_token_files_keep_the_training_order(spark):
    rows = [(i, f"word {i}", "ab"[i % 2], "x") for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = training_order(plan_mix(docs, repeating_weights(docs, (5, 2, 1))))
    wanted = [r["doc_id"] for r in mixed.orderBy("position", "doc_id").collect()]
    several = mixed.repartitionByRange(12, "position", "doc_id").sortWithinPartitions("position", "doc_id")
    written = staged(several.select(docs.columns), "test-mix")
    assert len(written.inputFiles()) > 1 and len(wanted) > 300
    found = corpus_pipeline.encode_documents(spark, written, "").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == wanted != sorted(wanted)


# Fingerprints


def test_equal_passages_share_phrases_wherever_they_stand():
    rng = random.Random(3)
    passage, other = invented_text(rng, 300), invented_text(rng, 300)
    whole, shifted, apart = fingerprints([passage, "x" + passage, other])
    assert likeness(whole, shifted) > 0.9 and likeness(whole, apart) < 0.3 and likeness(whole, whole) == 1
    assert 0.3 < likeness(whole, fingerprints([passage[: len(passage) // 2] + other[: len(other) // 2]])[0]) < 0.75
    texts = ["", "a", "aa", "aaa", "ab", "a" * 10_000, passage, passage, "日本" * 9]
    together = fingerprints(texts)
    assert together == [fingerprints([t])[0] for t in texts] and len(set(together)) == len(set(texts))


# Personal data


def test_base_spans_match_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind: str, text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit() and c.isascii()]
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(1)
    signs = ["a@b.c", "_", "@", ".", "1", "22", "255", "+1", "+4 ", "(5", "4111 1111 1111 1111", "-", " ", "x", "333", "0.0.0.0"]
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 14)))
        wanted = [(m.start(), k, m.end()) for k, n in enumerate(KINDS) for m in re.finditer(plain[n], text) if holds(n, m.group())]
        assert base_spans(text) == sorted(wanted), text


def test_contexts_find_identifiers_without_a_format(spark, odd_docs, no_docs):
    # Invented numbers: full ones teach the context, the short one has no format of its own.
    rows = [(i, f"so call me on +1 (202) 555-01{i:02d} today", "a", "x") for i in range(12)]
    rows += [(50, "please call me on 555-0199 soon", "a", "x"), (51, "room 555-0199 is free", "a", "x")]
    found = {r["doc_id"]: r for r in find_private_data(spark.createDataFrame(rows, DOCS).unionAll(odd_docs.where("doc_id < 4").withColumn("doc_id", odd_docs.doc_id + 90))).collect()}
    assert [(s["start"], s["kind"], s["stop"]) for s in found[50]["spans"]] == [(18, 3, 26)] and found[50]["base"] == []
    assert found[51]["spans"] == [] and found[91]["spans"] == [] and len(found) == 17
    assert find_private_data(no_docs).count() == 0


def test_contexts_find_identifiers_written_in_groups(spark):
    # Invented numbers and addresses: those with a format teach the contexts, the others have none.
    rows = [(i, f"so call me on +1 (202) 555-01{i:02d} today", "a", "x") for i in range(12)]
    rows += [(20 + i, f"she will log in from 192.0.2.{i} again", "a", "x") for i in range(12)]
    cards = [n for n in range(4111_1111_1111_0000, 4111_1111_1111_0200) if base_spans(str(n))][:12]
    rows += [(40 + i, f"please charge my card {n} now", "a", "x") for i, n in enumerate(cards)]
    wanted = {
        "call me on": ["020 7946 0958", "555 123 4567", "(017) 555-7713", "06 12 34 56 78", "555-0199"],
        "log in from": ["2001:db8::7", "fe80::1", "2001:db8:0:0:0:0:0:1"],
        "charge my card": ["4111 1111 1111 1112", "4111-1111-1111-1112"],
    }
    after = [" soon", ". 12 people came", ", 30 times", ""]
    texts = {}
    for context, found in wanted.items():
        for identifier in found:
            for end in after:
                texts[100 + len(texts)] = (f"now {context} ", identifier, end)
    texts[900] = ("now call me on ", "555-0199", " 24 hours a day")
    rows += [(i, "".join(parts), "a", "x") for i, parts in texts.items()]
    rows += [(950, "rooms 020 7946 0958 and fe80::1 are free", "a", "x")]
    spans = {r["doc_id"]: r["spans"] for r in find_private_data(spark.createDataFrame(rows, DOCS)).collect()}
    for i, parts in texts.items():
        assert ["".join(parts)[s["start"] : s["stop"]] for s in spans[i]] == [parts[1]], parts
    assert spans[950] == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Invented addresses and numbers.
    texts = ["a@b.org, c@d.org and e@f.org", "10.0.0.1 or 10.0.0.2", "4111 1111 1111 1111", "+1 (202) 555-0123 x@y.org", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data(spark, str(tmp_path)).select("doc_id", *[f"n_{name}" for name in KINDS])
    wanted = [(0, 3, 0, 0, 0), (1, 0, 2, 0, 0), (2, 0, 0, 1, 0), (3, 1, 0, 0, 1), (4, 0, 0, 0, 0)]
    assert sorted(map(tuple, found.collect())) == wanted


# Near duplicates


def similar_groups(rows: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in rows.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(11)
    rows: dict[int, str | None] = {r[0]: r[1] for r in odd_rows()}
    for base in range(12):
        text = invented_text(rng, rng.choice([3, 30, 120])).split()
        for copy in range(12):
            changed = [w if rng.random() > 0.01 * copy else rng.choice(WORDS) for w in text]
            rows[100 + 20 * base + copy] = " ".join(changed).upper() if copy % 5 == 4 else " ".join(changed)
    docs = spark.createDataFrame([(i, t, "a", "x") for i, t in rows.items()], DOCS)
    wanted = similar_groups(rows, 4, 80)
    for block in (2_000_000, 300):  # also with classes cut into blocks
        monkeypatch.setattr("tessera.llm.near_duplicates.BLOCK_SHINGLES", block)
        found = near_duplicates(docs, words=4).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == wanted and len(found) == len(rows)
    assert {r["doc_id"] for r in drop_near_duplicates(docs, words=4).collect()} == {i for i, g in wanted.items() if i == g}
    assert near_duplicates(no_docs).count() == 0


def test_blocks_link_only_across_halves():
    sets = [np.arange(10, dtype=np.uint64)] * 3
    assert similar_in_block([4, 2, 9], sets, 80) == [(4, 2), (9, 2)]
    assert similar_in_block([4, 2, 9], sets, 80, [0, 0, 1]) == [(4, 2), (9, 2)]
    assert similar_in_block([4, 2], sets[:2], 80, [0, 0]) == []


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}


# Benchmark leaks


def test_myers_distance_matches_the_table():
    rng = random.Random(4)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert best_match(item, text)[0] == min(row)


def test_leaks_are_found_with_edits_and_nothing_else(spark, odd_docs, no_docs):
    rng = random.Random(6)
    items = [(i, invented_text(rng, 30)) for i in range(5)] + [(7, None), (8, "found nowhere")]
    edited = list(items[1][1])
    for place in (20, 61, 90, 130):
        edited[place] = "#"[:0] if place == 61 else "z"
    rows = [
        (20, f"start {items[0][1].upper()} end", "a", "x"), (21, "- ".join(["no", "".join(edited), "more"]), "a", "x"),
        (22, items[2][1][:60] + invented_text(rng, 20), "a", "x"), (23, invented_text(rng, 500), "a", "x"),
    ]
    docs = spark.createDataFrame(rows, DOCS).unionAll(odd_docs)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()} == {(20, 0), (21, 1)}
    assert drop_leaks(docs, bench).count() == docs.count() - 2
    assert find_leaks(no_docs, bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark, odd_docs):
    # Invented questions, one of them in a script without blanks.
    items = spark.createDataFrame([(1, "Is it so?"), (2, "水は何色ですか"), (3, "?!"), (4, "ok")], "item_id long, text string")
    texts = ["He asked: is it so", "is it sold", "this it so", "そして水は何色ですかと聞いた", "OK", "book"]
    docs = spark.createDataFrame([(20 + i, t, "a", "x") for i, t in enumerate(texts)], DOCS).unionAll(odd_docs)
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(docs, items).collect()} == {(20, 1, 0), (23, 2, 0), (24, 4, 0)}


# Toxicity


def test_toxicity_generalises_to_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(8)
    # Invented insults; each text bends them in its own way.
    rows = []
    for i in range(600):
        words = invented_text(rng, rng.randint(5, 150)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "flarzig"]) + rng.choice(WORDS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    train, test = rows[:400], rows[400:]
    model = fit_model([t for _, t, _ in train], np.array([y for *_, y in train], dtype=float))
    right = (model.scores([t for _, t, _ in test]) >= 0.3) == np.array([y == 1 for *_, y in test])
    assert right.mean() > 0.95
    scored = score_toxicity(odd_docs.withColumnRenamed("extra", "score"), model).collect()
    assert len(scored) == 9 and all(0 <= r["score"] <= 1 for r in scored)
    assert score_toxicity(no_docs, model).count() == 0
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert train_toxicity(odd_docs, none).scores(["any"])[0] < 0.01


def test_toxicity_learns_from_long_texts_of_both_labels(spark):
    rng = random.Random(12)
    # Invented insults, one per 60 words, in texts of which none is short.
    rows = []
    for i in range(240):
        words = invented_text(rng, rng.randint(700, 1500)).split()
        if i % 3 == 0:
            for place in range(rng.randrange(60), len(words), 60):
                words[place] = rng.choice(["grobnik", "flarzig"]) + rng.choice(WORDS)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    assert min(len(text) for _, text, _ in rows) > 3000
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for text_chars in (40_000, 2_500):  # whole texts, and pieces of them
        model = train_toxicity(docs, docs.where("doc_id < 160").select("doc_id", "toxic"), text_chars=text_chars)
        flagged = model.scores([text for _, text, _ in rows[160:]]) >= 0.3
        assert (flagged == np.array([y == 1 for *_, y in rows[160:]])).mean() > 0.9


def test_pieces_spread_over_a_whole_text(spark):
    text = "".join(chr(0x4E00 + i) for i in range(5000))
    short, long = (r[0] for r in spark.createDataFrame([(text[:2000],), (text,)], "text string").select(spread_pieces(F.col("text"), 2000)).collect())
    assert short == text[:2000] and long.split(" ") == [text[i : i + 500] for i in (0, 1500, 3000, 4500)]


# The pipeline


def test_pipeline_keeps_columns_and_takes_odd_rows(spark, odd_docs, tmp_path):
    names = ["score", "size", "position"]
    extra = odd_docs.select("doc_id", "text", "source", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names], F.lit(1).alias("positions"))
    extra.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (4, None), (7, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "One"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = extra
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)), f"test-{name}")
        assert docs.columns == extra.columns, name
        for r in docs.collect():
            assert [r[n] for n in names] == [f"{n}{r['doc_id']}" for n in names] and r["positions"] == 1
    kept = {r["doc_id"] for r in docs.collect()}
    assert kept and not kept & {4, 6, 8}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept
