"""Jobs whose answers SQL cannot state exactly: estimates, fits, written files and failures."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import numpy as np
import pytest

from compare import duck
from conftest import data_root
from tessera.plans import calendar, catalogue, diet, sites, traffic, weather
from tessera.sources import read_committed


def test_destination_estimates_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.country: r.approx_pairs for r in traffic.destination_pairs_approx(spark, root).collect()}
    exact = dict(
        duck(root).execute(
            "SELECT country, count(DISTINCT (australian_port, month)) FROM city_pairs "
            "WHERE passengers_out > 0 AND country IS NOT NULL GROUP BY country"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def _encoded_numpy(spark, root, features):
    encoded = sites.encoded_sites(spark, root).toPandas()
    train = encoded[encoded.split == "train"]
    test = encoded[encoded.split == "test"].sort_values("site_id")
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float) for f in features])
    beta, *_ = np.linalg.lstsq(x, train.revenue.astype(float), rcond=None)
    xt = np.column_stack([np.ones(len(test))] + [test[f].astype(float) for f in features])
    return test.site_id.tolist(), xt @ beta


def test_revenue_predictions_match_numpy(spark):
    root = data_root("odd")
    encoded = sites.encoded_sites(spark, root)
    train = encoded.where("split = 'train'")
    features = sites.pruned_features(train, [c for c in encoded.columns if c not in sites.NOT_REVENUE_FEATURES])
    ids, want = _encoded_numpy(spark, root, features)
    out = tempfile.mkdtemp(prefix="revenue-")
    got = {r.site_id: r.predicted_revenue for r in sites.atm_revenue_prediction(spark, root, out=out).collect()}
    assert [got[i] for i in ids] == pytest.approx(list(want), rel=1e-6, abs=1e-6)
    written = sorted(glob.glob(os.path.join(out, "attempt-*", "part-*.csv")))
    lines = [line for path in written for line in open(path).read().splitlines()]
    values = [float(v) for v in lines if v != "predicted_revenue"]
    assert lines[0] == "predicted_revenue" and values == pytest.approx(list(want), rel=1e-6, abs=1e-6)


def test_feature_importance_matches_fits_without_each_feature(spark):
    root = data_root("odd")
    encoded = sites.encoded_sites(spark, root)
    train = encoded.where("split = 'train'")
    features = sites.pruned_features(train, [c for c in encoded.columns if c not in sites.NOT_REVENUE_FEATURES])
    revenue = {r.site_id: float(r.revenue) for r in encoded.where("split = 'test'").collect()}

    def error(kept):
        ids, predicted = _encoded_numpy(spark, root, kept)
        return np.mean((np.array([revenue[i] for i in ids]) - predicted) ** 2)

    got = {r.feature: (r.mse_without, r.mse_full) for r in sites.atm_revenue_importance(spark, root).collect()}
    assert set(got) == set(features)
    full = error(features)
    for feature, errors in got.items():
        assert errors == pytest.approx((error([f for f in features if f != feature]), full), rel=1e-6)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_route_forecasts_match_numpy(spark, sf):
    root = data_root(sf)
    frame = spark.read.parquet(f"{root}/city_pairs.parquet").dropDuplicates().toPandas()
    frame["t"] = 12 * frame.year + frame.month_num
    last = int(frame.t.max())
    got = {(r.australian_port, r.foreign_port, 12 * r.year + r.month_num): r.forecast for r in traffic.route_passenger_forecast(spark, root).collect()}
    assert len(got) == 12 * len(frame.groupby(["australian_port", "foreign_port"]))
    fitted = 0
    for (ours, theirs), rows in frame.groupby(["australian_port", "foreign_port"]):
        seen = rows.dropna(subset=["passengers_in", "passengers_out"])
        y = (seen.passengers_in + seen.passengers_out).to_numpy(dtype=float)
        months = sorted(set(seen.month_num))
        known = len(seen.drop_duplicates("t")) > len(months)
        if known:
            levels = np.column_stack([seen.month_num == m for m in months]).astype(float)
            beta, *_ = np.linalg.lstsq(np.column_stack([seen.t - last, levels]), y, rcond=None)
        for t in range(last + 1, last + 13):
            month = (t - 1) % 12 + 1
            if known and month in months:
                want = beta[0] * (t - last) + beta[1 + months.index(month)]
                assert got[ours, theirs, t] == pytest.approx(want, abs=1e-6 * max(1.0, y.max()))
                fitted += 1
            else:
                assert got[ours, theirs, t] is None
    assert fitted


def test_diet_regression_matches_numpy(spark):
    root = data_root("sf0.01")
    frame = spark.read.parquet(f"{root}/diet_trials.parquet").dropna().toPandas()
    x = np.column_stack([np.ones(len(frame))] + [frame[c].astype(float) for c in diet.FEATURES])
    beta, *_ = np.linalg.lstsq(x, frame.weight6weeks, rcond=None)
    got = {r.term: (r.coefficient, r.rows) for r in diet.diet_weight_regression(spark, root).collect()}
    for term, b in zip(["intercept"] + diet.FEATURES, beta):
        assert got[term][0] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term][1] == len(frame)


def test_rating_prediction_written_in_site_order(spark):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="rating-")
    got = sites.atm_rating_prediction(spark, root, out=out).orderBy("site_id").collect()
    written = sorted(glob.glob(os.path.join(out, "attempt-*", "part-*.csv")))
    lines = [line for path in written for line in open(path).read().splitlines() if line != "predicted_rating"]
    assert [int(v) for v in lines] == [r.predicted_rating for r in got]


@pytest.mark.parametrize("job,product", [("forecast_steps", "civil"), ("forecast_days", "civillight")])
def test_quarantine_holds_unparsable_payloads(spark, job, product):
    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="quarantine-")
    steps = getattr(weather, job)(spark, root, out=out)
    bad = read_committed(spark, out).where("part = 'quarantine'").collect()
    assert all(r.payload is not None and r.series is None for r in bad)
    ids = {r.payload_id for r in bad}
    want = {
        r[0]
        for r in duck(root).execute(
            f"SELECT DISTINCT payload_id FROM forecast_payloads WHERE product = '{product}' AND NOT "
            "CASE WHEN json_valid(payload) THEN json_type(payload, '$.dataseries') = 'ARRAY' ELSE false END"
        ).fetchall()
    }
    assert ids == want
    assert not ids & {r.payload_id for r in steps.select("payload_id").distinct().collect()}


def test_statistics_documents_are_written(spark):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="docs-")
    docs = calendar.calendar_statistics_documents(spark, root, out=out)
    stats = {r.calendar_id: (r.total, r.total_current_week, r.total_current_month) for r in calendar.calendar_statistics(spark, root).collect()}
    daily = {(r.calendar_id, r.event_date.strftime("%d-%m-%Y")): r.events for r in calendar.calendar_daily_counts(spark, root).collect()}
    for row in docs.collect():
        assert (row.total, row.total_current_week, row.total_current_month) == stats[row.calendar_id]
        assert row.per_day == {d: n for (c, d), n in daily.items() if c == row.calendar_id}


def test_event_details_has_one_row_per_event(spark):
    root = data_root("odd")
    details = weather.event_details(spark, root)
    events = spark.read.parquet(f"{root}/calendar_events.parquet")
    assert details.count() == events.count() == details.select("event_id").distinct().count()
    joined = {r.event_id: r for r in details.collect()}
    for r in weather.event_weather(spark, root).collect():
        assert joined[r.event_id].weather == r.weather and joined[r.event_id].temperature == r.temperature
    for r in calendar.event_neighbours(spark, root).collect():
        assert joined[r.event_id].next_event_id == r.next_event_id


def test_jobs_fail_on_bad_parameters(spark):
    root = data_root("sf0.001")
    with pytest.raises(ValueError):
        weather.town_weather_table(spark, root, day=dt.date(2024, 12, 27))
    with pytest.raises(ValueError):
        calendar.calendar_page(spark, root, page_no=10_000)
    with pytest.raises(ValueError):
        calendar.calendar_page(spark, root, size=0)
    with pytest.raises(ValueError):
        calendar.calendar_sorted(spark, root, spec="date")
    with pytest.raises(ValueError):
        catalogue.catalogue_core_columns(spark, root, drop=["no_such_column"])


def test_catalogue_clean_is_written_once(spark):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="clean-")
    first = catalogue.catalogue_clean(spark, root, out=out)
    files = first.inputFiles()
    assert catalogue.catalogue_clean(spark, root, out=out).inputFiles() == files
    assert first.count() == spark.read.parquet(f"{root}/catalogue.parquet").count()
