"""Air-traffic reports over city-pair traffic and seat rows.

* Direction flags and per-port counts classify each (in, out) measure pair.
* Country averages divide by the number of months in the whole table (a scalar subquery).
* Seat utilisation joins traffic to seat rows on (year, month, port, port, country) and takes
  an unweighted mean of means: route-month, then region-month, then region-year.

Seat rows are the largest table. They are reduced to one (sum, count) row per route, month and
direction before the join, so the join and everything after it move aggregates, not seat rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import classify_direction, directional_ratio, round_half_even
from tessera.operators.aggregate import conditional_counts, pivot_counts
from tessera.operators.columns import quoted, row_digest
from tessera.operators.ordering import top_k
from tessera.sources import read_table

MEASURES = {
    "passenger": ("passengers_in", "passengers_out"),
    "freight": ("freight_in_tonnes", "freight_out_tonnes"),
    "mail": ("mail_in_tonnes", "mail_out_tonnes"),
}

YEARS = list(range(2003, 2025))

# Stage-1 keys of the utilisation report: one route, month and direction.
ROUTE_MONTH_KEYS = [
    "year",
    "month",
    "australian_port",
    "foreign_port",
    "port_region",
    "passengers_in",
    "passengers_out",
    "in_out",
]


def traffic_direction_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each city-pair row flagged IN, OUT or SAME for passengers, freight and mail."""
    pairs = read_table(spark, root, "city_pairs")
    flags = [classify_direction(F.col(i), F.col(o)).alias(f"{m}_in_out") for m, (i, o) in MEASURES.items()]
    return pairs.select("month", "australian_port", "foreign_port", "country", *flags)


def port_direction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per Australian port, rows leaning IN and OUT for each measure; ports never leaning are left out.

    ``position`` ranks the ports by passenger-in count (descending, then port). The ranking
    window runs over the per-port result, one row per port.
    """
    pairs = read_table(spark, root, "city_pairs").where(F.col("australian_port").isNotNull())
    counts = {}
    for m, (i, o) in MEASURES.items():
        flag = classify_direction(F.col(i), F.col(o))
        counts[f"{m}_in_count"] = flag == "IN"
        counts[f"{m}_out_count"] = flag == "OUT"
    per_port = conditional_counts(pairs, ["australian_port"], counts)
    leaning = sum((F.col(c) for c in counts), F.lit(0)) > 0
    rank = Window.orderBy(F.col("passenger_in_count").desc(), F.col("australian_port").asc())
    return per_port.where(leaning).withColumn("position", F.row_number().over(rank))


def country_monthly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per country, measure sums divided by the distinct months of the whole table.

    The month count is a scalar subquery; averages are rounded half-even to two places and
    ``position`` orders countries by the unrounded passenger-in average, then country.
    """
    pairs = read_table(spark, root, "city_pairs")
    months = pairs.agg(F.count_distinct("month")).scalar()
    names = {
        "passengers_in": "avg_passengers_in",
        "passengers_out": "avg_passengers_out",
        "freight_in_tonnes": "avg_freight_in",
        "freight_out_tonnes": "avg_freight_out",
        "mail_in_tonnes": "avg_mail_in",
        "mail_out_tonnes": "avg_mail_out",
    }
    sums = pairs.where(F.col("country").isNotNull()).groupBy("country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]
    )
    averages = sums.select("country", *[(F.col(c) / months).alias(c) for c in names])
    rank = Window.orderBy(F.col("passengers_in").asc(), F.col("country").asc())
    return averages.withColumn("position", F.row_number().over(rank)).select(
        "country", *[round_half_even(F.col(c)).alias(n) for c, n in names.items()], "position"
    )


def _outbound_port_months(spark: SparkSession, root: str) -> DataFrame:
    pairs = read_table(spark, root, "city_pairs")
    return pairs.where((F.col("passengers_out") > 0) & F.col("country").isNotNull()).select(
        "country", "australian_port", "month"
    )


def top_destination_countries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` countries with most distinct (Australian port, month) pairs carrying outbound passengers.

    The count keeps the historical name ``unique_foreignport_count`` although foreign ports
    play no part in it.
    """
    triples = _outbound_port_months(spark, root).distinct()
    counts = triples.groupBy("country").agg(F.count(F.lit(1)).alias("unique_foreignport_count"))
    return top_k(counts, [F.col("unique_foreignport_count").desc(), F.col("country").asc()], k)


def destination_pairs_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per country, a HyperLogLog estimate of the distinct (port, month) pairs with outbound passengers."""
    rows = _outbound_port_months(spark, root)
    return rows.groupBy("country").agg(
        F.approx_count_distinct(F.struct("australian_port", "month"), rsd).alias("approx_pairs")
    )


def oriented_seats(seats: DataFrame) -> DataFrame:
    """Seat rows with source and destination city: ``O`` leaves from Australia, anything else arrives."""
    out = F.col("in_out") == "O"
    return seats.withColumns(
        {
            "source_city": F.when(out, F.col("australian_city")).otherwise(F.col("international_city")),
            "destination_city": F.when(out, F.col("international_city")).otherwise(F.col("australian_city")),
        }
    )


def seat_route_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every seat row with its source and destination city by direction."""
    seats = oriented_seats(read_table(spark, root, "seat_rows"))
    return seats.select(
        "year",
        "month",
        "in_out",
        "airline",
        "route",
        "australian_city",
        "international_city",
        "source_city",
        "destination_city",
    )


def airline_route_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and directed city pair, seat rows with a route in each year 2003-2024."""
    seats = oriented_seats(read_table(spark, root, "seat_rows"))
    keys = ["airline", "source_city", "destination_city"]
    seats = seats.where(F.col("airline").isNotNull() & F.col("source_city").isNotNull() & F.col("destination_city").isNotNull())
    return pivot_counts(seats, keys, "year", YEARS, "route")


def airline_route_decline(spark: SparkSession, root: str) -> DataFrame:
    """Per directed city pair, its airlines and those whose yearly seat rows decline.

    An airline declines where the least-squares line of its counts over the years falls. Only
    the sign of the slope matters, so it is computed in whole numbers and no rounding enters.
    """
    counts = airline_route_year_counts(spark, root)
    slope = reduce(add, [F.lit(len(YEARS) * year - sum(YEARS)) * quoted(str(year)) for year in YEARS])
    return counts.groupBy("source_city", "destination_city").agg(
        F.count(F.lit(1)).alias("airlines"), F.count_if(slope < 0).alias("declining")
    )


def _route_months(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1: mean seats and utilisation per route, month and direction of the joined tables."""
    pairs = read_table(spark, root, "city_pairs").where(
        F.col("passengers_in").isNotNull() & F.col("passengers_out").isNotNull()
    )
    seats = read_table(spark, root, "seat_rows").where(
        F.col("port_region").isNotNull() & F.col("in_out").isNotNull()
    )
    # Rows sent twice count once. Only keys, seats and a digest of the whole row move; equal rows meet
    # on the keys by which seats are then grouped.
    needed = ["year", "month", "australian_city", "international_city", "port_country", "port_region", "in_out", "max_seats"]
    seats = seats.select(*needed, *row_digest(seats)).repartition(*needed[:4]).distinct()
    seat_groups = seats.groupBy(
        "year", "month", "australian_city", "international_city", "port_country", "port_region", "in_out"
    ).agg(F.sum("max_seats").alias("_seats"), F.count("max_seats").alias("_n"))
    joined = pairs.join(
        seat_groups,
        (pairs["year"] == seat_groups["year"])
        & (pairs["month"] == seat_groups["month"])
        & (pairs["australian_port"] == seat_groups["australian_city"])
        & (pairs["foreign_port"] == seat_groups["international_city"])
        & (pairs["country"] == seat_groups["port_country"]),
    ).select(
        pairs["year"],
        pairs["month"],
        "australian_port",
        "foreign_port",
        "port_region",
        "passengers_in",
        "passengers_out",
        "in_out",
        "_seats",
        "_n",
    )
    stage1 = joined.groupBy(*ROUTE_MONTH_KEYS).agg(
        F.try_divide(F.sum("_seats").cast("double"), F.when(F.sum("_n") > 0, F.sum("_n"))).alias("mean_seats")
    )
    return stage1.withColumn(
        "seat_utilisation",
        directional_ratio(F.col("in_out"), F.col("passengers_in"), F.col("passengers_out"), F.col("mean_seats")),
    )


def route_month_mean_seats(spark: SparkSession, root: str) -> DataFrame:
    """Mean seats per joined route, month and direction, and the utilisation it implies."""
    return _route_months(spark, root).select(*ROUTE_MONTH_KEYS, "mean_seats", "seat_utilisation")


def region_seat_utilisation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean route utilisation per (year, month, region, direction)."""
    return _route_months(spark, root).groupBy("year", "month", "port_region", "in_out").agg(
        F.avg("seat_utilisation").alias("seat_utilisation")
    )


def region_seat_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly utilisation per region and direction: the unweighted mean of the monthly means."""
    monthly = region_seat_utilisation_monthly(spark, root)
    return monthly.groupBy("year", "port_region", "in_out").agg(F.avg("seat_utilisation").alias("seat_utilisation"))


def traffic_seat_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Traffic against seat rows per route and month: what each lists, and the seats that find no partner.

    Utilisation joins seat rows to traffic on route, month and country. Seat rows whose country is
    spelled otherwise, or whose route-month carries no traffic, drop out of it; here they show up
    as ``lost_seats``. Both tables are stacked and summed, so no join is needed and a route-month
    found in one of them only has its row too.
    """
    keys = ["year", "month", "australian_port", "foreign_port"]
    traffic = read_table(spark, root, "city_pairs").select(
        *keys, "country", F.lit(True).alias("flown"), F.lit(0).alias("rows"), F.lit(0).cast("long").alias("seats")
    )
    seats = read_table(spark, root, "seat_rows").select(
        "year",
        "month",
        F.col("australian_city").alias("australian_port"),
        F.col("international_city").alias("foreign_port"),
        F.col("port_country").alias("country"),
        F.lit(False).alias("flown"),
        F.lit(1).alias("rows"),
        F.coalesce("max_seats", F.lit(0)).alias("seats"),
    )
    by_country = traffic.unionByName(seats).groupBy(*keys, "country").agg(
        F.bool_or("flown").alias("flown"), F.sum("rows").alias("rows"), F.sum("seats").alias("seats")
    )
    joins = F.col("flown") & F.col("country").isNotNull()
    return by_country.groupBy(*keys).agg(
        F.bool_or("flown").alias("in_traffic"),
        F.sum("rows").alias("listed"),
        F.sum(F.when(joins, F.col("rows")).otherwise(0)).alias("joined"),
        F.sum(F.when(joins, 0).otherwise(F.col("seats"))).alias("lost_seats"),
    )


def route_passenger_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Passengers of every route in each of the twelve months after the last one in the table.

    A route's passengers are fitted by least squares as one slope over time plus a level for each
    calendar month. The slope comes from the deviations from each calendar month's means, so the
    fit takes two sums per route and month, and no row is gathered. A forecast is null where its
    calendar month was never observed, or where no calendar month was observed in two years.
    """
    route = ["australian_port", "foreign_port"]
    pairs = read_table(spark, root, "city_pairs")
    month_number = 12 * F.col("year") + F.col("month_num")
    # Rows sent twice count once.
    rows = pairs.select(
        *route, "month_num", month_number.alias("t"), (F.col("passengers_in") + F.col("passengers_out")).alias("passengers")
    ).distinct()
    t = F.when(F.col("passengers").isNotNull(), F.col("t"))
    months = rows.groupBy(*route, "month_num").agg(
        F.avg(t).alias("mean_t"),
        F.avg("passengers").alias("mean_passengers"),
        (F.count("passengers") * F.covar_pop(t, "passengers")).alias("together"),
        (F.count("passengers") * F.var_pop(t)).alias("spread"),
    )
    level = F.struct("month_num", F.struct("mean_t", "mean_passengers"))
    fits = months.groupBy(*route).agg(
        F.try_divide(F.sum("together"), F.sum("spread")).alias("slope"),
        F.map_from_entries(F.collect_list(level)).alias("levels"),
    )
    last = pairs.agg(F.max(month_number)).scalar()
    ahead = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("t", last + F.col("step"))
    ahead = ahead.withColumn("month_num", F.pmod(F.col("t") - 1, F.lit(12)) + 1)
    means = F.try_element_at("levels", F.col("month_num"))
    return ahead.select(
        *route,
        ((F.col("t") - F.col("month_num")) / 12).cast("int").alias("year"),
        "month_num",
        (means["mean_passengers"] + F.col("slope") * (F.col("t") - means["mean_t"])).alias("forecast"),
    )
