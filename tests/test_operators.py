"""Operators on small hand-made tables, checked against brute force where it applies."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.admission import admit_in_order, allocate_ids
from tessera.operators.aggregate import dominant_share, null_profile, staged_mean
from tessera.operators.columns import drop_columns, select_columns
from tessera.operators.joins import overlap_counts, overlap_pairs
from tessera.operators.models import (
    chi2_scores,
    classification_metrics,
    confusion_counts,
    least_squares,
    majority_vote,
    ordinal_encode,
    predict_linear,
    regression_metrics,
)
from tessera.operators.neighbours import fit_cells, nearest_neighbours
from tessera.operators.ordering import neighbour_links, number_rows, page, parse_sort_spec, shuffle_rows


def test_admission_is_a_fold(spark):
    rows = [(1, 1, 540, 600), (2, 1, 570, 630), (3, 1, 600, 660), (4, 1, 540, 600), (5, 2, 570, 630)]
    df = spark.createDataFrame(rows, "seq long, day int, f int, t int")
    got = {r.seq: r.admitted for r in admit_in_order(df, ["day"], "seq", ("f", "t")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_admission_matches_replay_on_random_intervals(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        start = rng.randrange(0, 1400)
        rows.append((seq, rng.randrange(3), start, start + rng.randrange(1, 40)))
    df = spark.createDataFrame(rows, "seq long, day int, f int, t int")
    got = {r.seq: r.admitted for r in admit_in_order(df, ["day"], "seq", ("f", "t")).collect()}
    taken: dict[int, list[tuple[int, int]]] = {}
    for seq, day, f, t in rows:
        ok = all(not (a < t and b > f) for a, b in taken.get(day, []))
        if ok:
            taken.setdefault(day, []).append((f, t))
        assert got[seq] == ok


def test_allocate_ids_fills_gaps(spark):
    used = spark.createDataFrame([(0,), (1,), (3,)], "event_id long")
    new = spark.createDataFrame([(30,), (10,), (20,)], "seq long")
    got = sorted((r.seq, r.new_id) for r in allocate_ids(spark, used, new, "seq").collect())
    assert got == [(10, 2), (20, 4), (30, 5)]


def test_ids_come_from_blocks_with_gaps(spark):
    # Three full blocks but for a few gaps, ids far beyond them, and rows without an id or with one twice.
    gaps = {5, 32_767, 32_768, 70_000, 98_303}
    ids = [i for i in range(98_304) if i not in gaps] + [10**12, 7, None, -3]
    used = spark.createDataFrame([(i,) for i in ids], "event_id long")
    new = spark.range(40_000).withColumnRenamed("id", "seq")
    got = [r.new_id for r in allocate_ids(spark, used, new, "seq").orderBy("seq").collect()]
    assert got == sorted(gaps) + list(range(98_304, 98_304 + 40_000 - len(gaps)))


def test_allocate_ids_match_brute_force_with_sparse_ids(spark):
    rng = random.Random(5)
    ids = [rng.randrange(60) for _ in range(50)] + [-3, -1, 10**15]
    used = spark.createDataFrame([(i,) for i in ids], "event_id long")
    new = spark.createDataFrame([(s,) for s in rng.sample(range(1000), 40)], "seq long")
    got = sorted((r.seq, r.new_id) for r in allocate_ids(spark, used, new, "seq").collect())
    taken = {i for i in ids if i >= 0}
    free = [i for i in range(200) if i not in taken][:40]
    assert got == list(zip(sorted(r.seq for r in new.collect()), free))
    assert allocate_ids(spark, used, new.limit(0), "seq").count() == 0


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(3)
    left = [(i, rng.randrange(2), s, s + rng.randrange(1, 200)) for i, s in ((i, rng.randrange(1200)) for i in range(150))]
    right = [(i, rng.randrange(2), s, s + rng.randrange(1, 200)) for i, s in ((i, rng.randrange(1200)) for i in range(150))]
    ldf = spark.createDataFrame(left, "lid int, k int, lf int, lt int")
    rdf = spark.createDataFrame(right, "rid int, k int, rf int, rt int")
    got = sorted((r.lid, r.rid) for r in overlap_pairs(ldf, rdf, ["k"], ("lf", "lt"), ("rf", "rt")).collect())
    want = sorted((a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] < b[3] and a[3] > b[2])
    assert got == want
    counted = overlap_counts(ldf, rdf, ["k"], ("lf", "lt"), ("rf", "rt")).collect()
    semi = sorted(r.lid for r in counted if r.overlaps)
    assert semi == sorted({p[0] for p in want})
    anti = sorted(r.lid for r in counted if not r.overlaps)
    assert anti == sorted(set(range(150)) - {p[0] for p in want})
    # Repeated right rows count once each; a left key absent on the right counts 0.
    rdup = rdf.unionByName(rdf.where("rid < 20"))
    ldf3 = ldf.unionByName(spark.createDataFrame([(999, 7, 10, 20)], "lid int, k int, lf int, lt int"))
    counts = {r.lid: (r.k, r.overlaps) for r in overlap_counts(ldf3, rdup, ["k"], ("lf", "lt"), ("rf", "rt")).collect()}
    expect = {a[0]: (a[1], sum((2 if b[0] < 20 else 1) for b in right if a[1] == b[1] and a[2] < b[3] and a[3] > b[2])) for a in left}
    expect[999] = (7, 0)
    assert counts == expect


def test_touching_intervals_do_not_overlap(spark):
    booked = spark.createDataFrame([(1, 540, 600)], "k int, rf int, rt int")
    cands = spark.createDataFrame([(1, 1, 600, 660), (2, 1, 599, 601)], "id int, k int, lf int, lt int")
    hit = [r.id for r in overlap_counts(cands, booked, ["k"], ("lf", "lt"), ("rf", "rt")).collect() if r.overlaps]
    assert hit == [2]


def test_number_rows_is_a_global_order(spark):
    rows = [(i, random.Random(i).randrange(50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = {r.id: r.position for r in number_rows(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {id_: pos for pos, (id_, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == want


def test_neighbour_links_match_a_global_window(spark):
    rng = random.Random(11)
    rows = [(i, rng.randrange(3), rng.randrange(20), rng.randrange(100)) for i in range(300)]
    # A hot day holding a third of the rows, some sharing a minute, and a null calendar.
    rows += [(1000 + i, 1, 5, rng.randrange(5)) for i in range(150)] + [(2000 + i, None, 3, i) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, cal int, day int, minute int")
    got = {r.id: (r.previous_id, r.next_id) for r in neighbour_links(df, ["cal"], "day", "minute", "id").collect()}
    w = Window.partitionBy("cal").orderBy("day", "minute", "id")
    want = {r.id: (r.p, r.n) for r in df.select("id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n")).collect()}
    assert got == want


def test_shuffle_rows_is_a_seeded_permutation(spark):
    import hashlib

    df = spark.range(200).withColumnRenamed("id", "site_id").repartition(5)
    got = [r.site_id for r in shuffle_rows(df, "site_id", seed=3).orderBy("shuffle_position").collect()]
    want = sorted(range(200), key=lambda k: (hashlib.md5(f"3{k}".encode()).hexdigest(), k))
    assert got == want
    again = [r.site_id for r in shuffle_rows(df.repartition(3), "site_id", seed=3).orderBy("shuffle_position").collect()]
    other = [r.site_id for r in shuffle_rows(df, "site_id", seed=4).orderBy("shuffle_position").collect()]
    assert again == got and sorted(other) == list(range(200)) and other != got


def test_page_bounds(spark):
    df = spark.range(12).withColumnRenamed("id", "event_id")
    rows, total = page(df, [F.col("event_id").asc()], 3, 5)
    assert [(r.position, r.event_id) for r in rows.collect()] == [(11, 10), (12, 11)] and total == 12
    with pytest.raises(ValueError):
        page(df, [F.col("event_id").asc()], 4, 5)
    with pytest.raises(ValueError):
        page(df, [F.col("event_id").asc()], 1, 0)


def test_pages_match_the_sorted_rows(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(30)) for i in range(97)]
    df = spark.createDataFrame(rows, "event_id long, v int").repartition(4)
    want = [(at, i) for at, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)]
    for page_no in (1, 4, 10):
        got, total = page(df, [F.col("v").desc(), F.col("event_id").asc()], page_no, 10)
        assert total == 97
        assert sorted((r.position, r.event_id) for r in got.collect()) == want[10 * page_no - 10 : 10 * page_no]


def test_sort_spec_errors(spark):
    keys = {"date": F.col("d"), "name": F.col("n")}
    assert len(parse_sort_spec("+date,-name", keys)) == 2
    for bad in ("date", "+date,name", "+colour", "+"):
        with pytest.raises(ValueError):
            parse_sort_spec(bad, keys)


def test_unknown_columns_are_errors(spark):
    df = spark.createDataFrame([(1, 2)], "a int, `b.c` int")
    assert select_columns(df, ["b.c"]).columns == ["b.c"]
    assert drop_columns(df, ["b.c"]).columns == ["a"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"])


def test_null_profile_and_staged_mean(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x"), (4, "")], "a int, b string")
    assert {r.column_name: r.null_percent for r in null_profile(df).collect()} == {"a": 25.0, "b": 50.0}
    ratios = spark.createDataFrame([("jan", 1.0), ("jan", 3.0), ("feb", 5.0)], "month string, r double").withColumn("year", F.lit(1))
    got = staged_mean(ratios, [["year", "month"], ["year"]], "r", "mean").collect()[0]["mean"]
    assert got == 3.5


def test_dominant_share_threshold(spark):
    nine = spark.createDataFrame([(1,)] * 9 + [(2,)], "f int")
    ten = spark.createDataFrame([(1,)] * 10 + [(2,)], "f int")
    assert dominant_share(nine, ["f"]).collect()[0]["dominant_share"] == 0.9
    assert dominant_share(ten, ["f"]).collect()[0]["dominant_share"] > 0.9


def test_ordinal_encoding_codes(spark):
    train = spark.createDataFrame([("b",), ("B",), ("a",)], "c string")
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("zz",)], "c string")
    assert [r.c for r in ordinal_encode(train, df, ["c"]).collect()] == [2, 0, 1, 0, 3]


def test_chi2_score(spark):
    train = spark.createDataFrame([(0, 1), (0, 2), (1, 10), (1, 20)], "label int, f int")
    got = chi2_scores(train, ["f"], "label").collect()[0]
    assert got.score == pytest.approx(22.0909090909)
    assert got.selected


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    train = [(i, int(rng.integers(1, 5)), *map(int, rng.integers(0, 6, size=3))) for i in range(300)]
    train += [(300 + i, 2, 1, 1, 1) for i in range(40)]
    test = [(1000 + i, 0, *map(int, rng.integers(0, 6, size=3))) for i in range(60)] + [(2000, 0, 1, 1, 1)]
    schema = "id long, label int, a int, b int, c int"
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    got = {(r.test_key, r.neighbour_rank): (r.train_key, r.distance) for r in nearest_neighbours(tr, te, ["a", "b", "c"], "id", "label", 7).collect()}
    want = {}
    for q in test:
        d = sorted((sum(abs(x - y) for x, y in zip(q[2:], t[2:])), t[0]) for t in train)
        for rank, (dist, tid) in enumerate(d[:7], start=1):
            want[(q[0], rank)] = (tid, float(dist))
    assert got == want


def test_one_extreme_row_leaves_the_neighbours_of_others_right(spark):
    rng = np.random.default_rng(8)
    train = [(i, 1, *map(float, rng.normal(size=2))) for i in range(200)] + [(200, 1, 1e9, 0.0)]
    test = [(1000 + i, 0, *map(float, rng.normal(size=2))) for i in range(30)] + [(2000, 0, -1e6, 0.0)]
    schema = "id long, label int, a double, b double"
    found = nearest_neighbours(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema), ["a", "b"], "id", "label", 5)
    got = {(r.test_key, r.neighbour_rank): r.train_key for r in found.collect()}
    want = {}
    for q in test:
        nearest = sorted((abs(q[2] - t[2]) + abs(q[3] - t[3]), t[0]) for t in train)[:5]
        want |= {(q[0], rank): key for rank, (_, key) in enumerate(nearest, start=1)}
    assert got == want


def test_neighbours_stay_within_their_group(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(0, 3)), *map(int, rng.integers(0, 30, size=2))) for i in range(400)] + [(900, 7, 1, 1), (901, None, 1, 1), (902, 1, None, 1)]
    schema = "id long, fold int, a int, b int"
    train = spark.createDataFrame([r for r in rows if r[0] % 4 or r[0] > 500 and r[1] != 7], schema)
    test = spark.createDataFrame([r for r in rows if r[0] % 4 == 0], schema)
    found = nearest_neighbours(train, test, ["a", "b"], "id", "fold", 6, group="fold").collect()
    want = set()
    for q in (r for r in rows[:400] if r[0] % 4 == 0):
        near = sorted((abs(q[2] - t[2]) + abs(q[3] - t[3]), t[0]) for t in rows[:400] if t[0] % 4 and t[1] == q[1])
        want |= {(q[0], rank, key, float(d)) for rank, (d, key) in enumerate(near[:6], start=1)}
    assert {(r.test_key, r.neighbour_rank, r.train_key, r.distance) for r in found} == want
    assert nearest_neighbours(train.limit(0), test, ["a", "b"], "id", "fold", 6).count() == 0


def test_cells_do_not_grow_with_the_table():
    rng = np.random.default_rng(7)
    for rows in (2_000, 20_000):
        # One wide feature, one with few values, and many rows alike.
        points = np.column_stack([rng.integers(0, 20_000, rows), rng.integers(0, 5, rows), rng.integers(0, 2, rows)]).astype(float)
        cells = fit_cells(np.zeros(rows, dtype=np.int64), points, 40)
        sizes = np.bincount(cells.find(np.zeros(rows, dtype=np.int64), points))
        assert sizes.min() >= 40 and sizes.max() < 160


def test_majority_vote_tie_takes_smallest(spark):
    rows = [(1, r, 3) for r in range(10)] + [(1, 10 + r, 4) for r in range(10)]
    df = spark.createDataFrame(rows, "test_key long, train_key long, train_label int")
    assert majority_vote(df).collect()[0]["predicted"] == 3


def test_confusion_and_metrics(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 2)], "actual int, predicted int")
    conf = {(r.actual, r.predicted): r.sites for r in confusion_counts(df, "actual", "predicted").collect()}
    assert len(conf) == 9 and conf[(1, 2)] == 1 and conf[(3, 3)] == 0
    metrics = {r.rating: (r.precision, r.recall, r.accuracy) for r in classification_metrics(confusion_counts(df, "actual", "predicted")).collect()}
    assert metrics[1] == (1.0, 0.5, 0.5) and metrics[3] == (0.0, 0.0, 0.5)
    assert metrics[2][0] == pytest.approx(1 / 3)


def test_regression_metrics_constant_prediction(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "y double, p double")
    row = regression_metrics(df, "y", "p").collect()[0]
    assert row.mse == 1.0 and row.pearson_r is None and row.test_rows == 2


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 3.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, y double")
    model = least_squares(df, ["a", "b", "c"], "y")
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)
    assert model.intercept == pytest.approx(want[0], rel=1e-6)
    assert list(model.coefficients) == pytest.approx(list(want[1:]), rel=1e-6)
    pred = predict_linear(model, df, ["a", "b", "c"], "p").select("p").collect()
    assert [r.p for r in pred] == pytest.approx(list(np.column_stack([np.ones(200), x]) @ want), rel=1e-6)


def test_neighbour_search_sends_no_table_of_points_through_one_machine(spark, capsys):
    rows = spark.range(300).select("id", (F.col("id") % 17).alias("a"), (F.col("id") % 5).alias("label"))
    nearest_neighbours(rows.where("id % 3 > 0"), rows.where("id % 3 = 0"), ["a"], "id", "label", 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_reached_cells_match_brute_force_in_bounded_parts(monkeypatch):
    monkeypatch.setattr("tessera.operators.neighbours.PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    group, points = rng.integers(0, 2, 4000), rng.normal(size=(4000, 3)).round(1)
    cells = fit_cells(group, points, 10)
    of = cells.find(group, points)
    number = np.unique(of)
    low, high = (np.array([f(points[of == c], axis=0) for c in number]) for f in (np.min, np.max))
    owner = np.array([group[of == c][0] for c in number])
    asked, at, reach = rng.integers(0, 3, 200), rng.normal(size=(200, 3)), rng.choice([0.0, 0.3, np.inf], 200)
    parts = list(cells.reached(asked, at, reach, cells.bound(number, low, high)))
    away = (np.maximum(low - at[:, None], 0) + np.maximum(at[:, None] - high, 0)).sum(axis=2)
    wanted = np.argwhere((away <= reach[:, None]) & (asked[:, None] == owner))
    assert sorted((r, c) for row, cell in parts for r, c in zip(row.tolist(), cell.tolist())) == [(r, number[c]) for r, c in wanted.tolist()]
    assert max(len(row) for row, _ in parts) <= 500
