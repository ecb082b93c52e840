"""Catalogue jobs: clean places and years, profile nulls, filter, and count by place or country.

Places are cleaned by :func:`tessera.functions.canonicalize_place` (anything mentioning
London becomes ``London``, other hyphens become blanks) and years by
:func:`tessera.functions.extract_year` (four leading digits, else 0). None of these jobs
shuffles the catalogue except the counts, which aggregate map-side first; the place lookup is
a small table that Spark broadcasts by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import canonicalize_place, extract_year
from tessera.operators.aggregate import group_count, null_profile
from tessera.operators.columns import drop_columns
from tessera.session import output_dir
from tessera.sources import read_committed, read_export, read_table, write_committed

# The sparse and administrative columns that the core view leaves out.
SPARSE_COLUMNS = [
    "edition_statement",
    "corporate_author",
    "corporate_contributors",
    "former_owner",
    "engraver",
    "contributors",
    "issuance_type",
    "shelfmarks",
]


CATALOGUE_COLUMNS = [
    "identifier",
    "edition_statement",
    "place_of_publication",
    "date_of_publication",
    "publisher",
    "title",
    "author",
    "contributors",
    "corporate_author",
    "corporate_contributors",
    "former_owner",
    "engraver",
    "issuance_type",
    "flickr_url",
    "shelfmarks",
]

# Field texts that mean a missing value in catalogue exports.
MISSING = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"]


def import_catalogue(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Import delimited catalogue exports below ``path`` into a typed table.

    One pass writes both parts of the result under ``out``: good records as ``part=catalogue``,
    and malformed ones as ``part=quarantine`` with their text in ``malformed``. A record is
    malformed if its number of fields is wrong or its identifier is not a number. Returns the
    good records.
    """
    records = read_export(spark, path, {"identifier": "bigint"}, "malformed")
    fields = [c for c in CATALOGUE_COLUMNS if c != "identifier"]
    # A record without an identifier parses, so its text is put together again.
    text = F.coalesce("malformed", F.when(F.col("identifier").isNull(), F.to_csv(F.struct(*CATALOGUE_COLUMNS))))
    typed = records.select(
        "identifier", *[F.when(~F.col(c).isin(MISSING), F.col(c)).alias(c) for c in fields], text.alias("malformed")
    )
    parted = typed.withColumn("part", F.when(F.col("malformed").isNull(), "catalogue").otherwise("quarantine"))
    out = out or output_dir(spark, "catalogue_import", path)
    write_committed(parted, out, partition_by=["part"])
    written = read_committed(spark, out, schema=parted.schema)
    return written.where(F.col("part") == "catalogue").select(CATALOGUE_COLUMNS)


def cleaned(catalogue: DataFrame) -> DataFrame:
    """The catalogue with cleaned place (text) and year of publication (integer)."""
    return catalogue.withColumns(
        {
            "place_of_publication": canonicalize_place(F.col("place_of_publication")),
            "date_of_publication": extract_year(F.col("date_of_publication")),
        }
    )


def catalogue_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean every record's place and year and write the cleaned catalogue as a table.

    The table is written once under ``out`` (by default a folder below the session's shared
    folder named for this job and input); the committed table is returned.
    """
    out = out or output_dir(spark, "catalogue_clean", root, tables=["catalogue"])
    write_committed(cleaned(read_table(spark, root, "catalogue")), out)
    return read_committed(spark, out)


def catalogue_core_columns(spark: SparkSession, root: str, drop: list[str] | None = None) -> DataFrame:
    """Drop the sparse columns; a drop list naming an absent column is an error."""
    return drop_columns(read_table(spark, root, "catalogue"), SPARSE_COLUMNS if drop is None else drop)


def catalogue_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of nulls in each catalogue column, computed in one pass."""
    return null_profile(read_table(spark, root, "catalogue"))


def catalogue_london_after_1866(spark: SparkSession, root: str, place: str = "London", after: int = 1866) -> DataFrame:
    """Records published in ``place`` strictly after year ``after``, on cleaned values."""
    books = cleaned(read_table(spark, root, "catalogue"))
    kept = books.where((F.col("place_of_publication") == place) & (F.col("date_of_publication") > after))
    return kept.select("identifier", "place_of_publication", "date_of_publication", "publisher", "title", "author")


def catalogue_place_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per distinct non-null cleaned place."""
    books = cleaned(read_table(spark, root, "catalogue")).select("place_of_publication")
    return group_count(books, ["place_of_publication"], name="records")


def catalogue_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Each record with the country of its cleaned place; unmatched records keep null."""
    books = cleaned(read_table(spark, root, "catalogue"))
    places = read_table(spark, root, "place_countries")
    return books.join(places, books["place_of_publication"] == places["city"], "left").select(
        "identifier", "place_of_publication", "city", "country"
    )


def catalogue_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched (record, lookup row) pairs per non-null country.

    Records are counted per place before the lookup, so the commonest place is one row there.
    """
    counts = catalogue_place_counts(spark, root)
    places = read_table(spark, root, "place_countries").where(F.col("country").isNotNull())
    matched = counts.join(places, counts["place_of_publication"] == places["city"])
    return matched.groupBy("country").agg(F.sum("records").alias("publications"))
