"""Import public holidays from landed JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import output_dir
from tessera.sources import read_committed, read_json_records, write_committed

# The keys of a holiday record, their types, and the columns that they become.
RECORD = (
    "date string, localName string, name string, countryCode string, fixed boolean, global boolean, "
    "counties array<string>, launchYear int, types array<string>"
)
COLUMNS = ["date", "local_name", "name", "country_code", "fixed", "is_global", "counties", "launch_year", "types"]


def import_holidays(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Import the JSON arrays of holiday records below ``path`` into a typed table and return it.

    One pass writes both parts of the result under ``out``: good records as ``part=holidays``, and
    bad records and files as ``part=quarantine`` with their text in ``malformed``. A record needs a
    date and a local name; dates stay text.
    """
    records = read_json_records(spark, path, RECORD, required=("date", "localName"), malformed="malformed")
    named = records.toDF(*COLUMNS, "malformed")
    parted = named.withColumn("part", F.when(F.col("malformed").isNull(), "holidays").otherwise("quarantine"))
    out = out or output_dir(spark, "holiday_import", path)
    write_committed(parted, out, partition_by=["part"])
    return read_committed(spark, out, schema=parted.schema).where("part = 'holidays'").select(COLUMNS)
