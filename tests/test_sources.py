"""Readers, writers and column helpers on small files and tables built by the tests."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators.columns import cast_columns, drop_incomplete, fill_nulls, filter_rows, rename_columns
from tessera.plans.holidays import import_holidays
from tessera.sources import read_committed, read_delimited, read_json_records, write_documents, write_ordered_delimited


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_delimited_quotes_blanks_and_separators(spark):
    # Made-up catalogue rows: a quoted separator, doubled quotes, an empty cell and a short row.
    text = 'Identifier,Place of Publication,Year\n1,"London, UK",1879\n2,"The ""Strand""",\n3,Oxford,abc\n4,Leeds\n'
    df = read_delimited(spark, _write(text, "books.csv"))
    rows = {r.Identifier: (r["Place of Publication"], r.Year) for r in df.collect()}
    assert rows == {1: ("London, UK", "1879"), 2: ('The "Strand"', None), 3: ("Oxford", "abc"), 4: ("Leeds", None)}
    semi = read_delimited(spark, _write("a;b\n1;2.5\n2;\n", "s.csv"), sep=";")
    assert dict(semi.dtypes) == {"a": "int", "b": "double"} and semi.where(F.col("b").isNull()).count() == 1
    tab = read_delimited(spark, _write("a\tb\nx\t1\ny\tNA\n", "t.tsv"), sep="\t", null_tokens=("NA",))
    assert sorted((r.a, r.b) for r in tab.collect()) == [("x", "1"), ("y", None)]
    typed = read_delimited(spark, _write("a,b\n1,2\n", "typed.csv"), schema="a long, b string")
    assert typed.dtypes == [("a", "bigint"), ("b", "string")]


def test_read_json_records_reads_an_array_file(spark):
    # Made-up holiday records as one JSON array.
    records = [{"date": "2024-12-25", "localName": "Christmas Day"}, {"date": "2024-12-26", "localName": None}]
    df = read_json_records(spark, _write(json.dumps(records), "holidays.json"), "date string, localName string")
    assert sorted((r.date, r.localName) for r in df.collect()) == [("2024-12-25", "Christmas Day"), ("2024-12-26", None)]


def test_holiday_import_sets_bad_records_aside(spark):
    good = {"date": "2024-01-01", "localName": "Neujahr", "name": "New Year", "countryCode": "DE", "fixed": True, "global": False}
    good |= {"counties": None, "launchYear": 1967, "types": ["Public"]}
    # Deliberately bad records, made up for the test.
    bad = [good | change for change in ({"date": None}, {"fixed": "true"}, {"launchYear": "1967"}, {"types": ["a", 1]}, {"name": 5})]
    bad += [{k: v for k, v in good.items() if k != "localName"}, 7, "text", None, [good], json.dumps(good)]
    more = good | {"counties": [], "types": [None], "colour": "red", "launchYear": None}
    path = _write(json.dumps([good, *bad[:6], more, *bad[6:], good], indent=1), "mixed.json")
    folder = os.path.dirname(path)
    broken = [json.dumps([good])[:-1], json.dumps(good), json.dumps([good]) + " x", " ", "[{'date': '2024-01-01'}]", "[NaN]"]
    twice = '[{"date": "2024-01-01", "date": "2024-01-02", "localName": "x"}, {"date": "2024-01-03", "localName": "y"}]'
    for i, text in enumerate([*broken, "", "[]", twice]):
        with open(os.path.join(folder, f"other{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(text)
    out = tempfile.mkdtemp(prefix="holidays-")
    rows = import_holidays(spark, folder, out).collect()
    first = ("2024-01-01", "Neujahr", "New Year", "DE", True, False)
    wanted = [(*first, None, 1967, ["Public"])] * 2 + [(*first, [], None, [None]), ("2024-01-03", "y", *[None] * 7)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, wanted))
    aside = [r["malformed"] for r in read_committed(spark, out).where("part = 'quarantine'").collect()]
    assert len(aside) == len(bad) + len(broken) + 1 and set(broken) <= set(aside)
    texts = [json.loads(t) for t in aside if t not in [*broken, "text"]]
    assert all(b in texts for b in bad if not isinstance(b, str)) and "text" in aside


def test_ordered_delimited_files_read_back_in_order(spark):
    df = spark.range(500).select((F.col("id") * 7919 % 500).alias("site_id"), (F.col("id") % 5).alias("rating")).repartition(6)
    out = tempfile.mkdtemp(prefix="ordered-")
    folder = write_ordered_delimited(df, out, ["site_id"], ["site_id", "rating"])
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "site_id,rating"
        lines += body[1:]
    assert [int(x.split(",")[0]) for x in lines] == list(range(500))
    assert read_committed(spark, out, "csv", header="true").count() == 500
    assert write_ordered_delimited(df, out, ["site_id"], ["site_id", "rating"]) == folder


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([(1, {"01-12-2024": 3}), (2, {})], "calendar_id long, per_day map<string,bigint>")
    out = tempfile.mkdtemp(prefix="docs-")
    write_documents(docs, out)
    back = read_committed(spark, out, "json", schema=docs.schema)
    assert sorted((r.calendar_id, r.per_day) for r in back.collect()) == [(1, {"01-12-2024": 3}), (2, {})]


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(1, "London", "1879", None), (2, None, "x", 3.0), (3, "Leeds", None, 1.5)],
        "`Identifier` long, `Place of Publication` string, `Date of Publication` string, score double",
    )
    renamed = rename_columns(df)
    assert renamed.columns == ["Identifier", "Place_of_Publication", "Date_of_Publication", "score"]
    assert rename_columns(df, {"score": "points"}).columns[-1] == "points"
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"})
    filled = fill_nulls(df, 0, ["score"])
    assert sorted(r.score for r in filled.collect()) == [0.0, 1.5, 3.0]
    assert sorted(r.Identifier for r in drop_incomplete(df).collect()) == []
    assert sorted(r.Identifier for r in drop_incomplete(df, ["Place of Publication"]).collect()) == [1, 3]
    cast = cast_columns(df, {"Date of Publication": "int"})
    assert sorted((r.Identifier, r["Date of Publication"]) for r in cast.collect()) == [(1, 1879), (2, None), (3, None)]
    assert [r.Identifier for r in filter_rows(renamed, "Place_of_Publication = 'London' AND Identifier < 2").collect()] == [1]
    assert [r.Identifier for r in filter_rows(df, F.col("score") > 2).collect()] == [2]
