"""Table readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.functions import is_json


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    null_tokens: tuple[str, ...] = (),
) -> DataFrame:
    """Read comma, semicolon or tab separated files that carry a header row.

    Quoted fields may hold the separator and doubled quotes; empty cells are null. Without a
    schema the column types are inferred. ``null_tokens`` lists further cell texts (such as
    ``NA``) that mean a missing value: without a schema, such files are read as text.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    elif not null_tokens:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if null_tokens:
        tokens = list(null_tokens)
        df = df.select(
            [F.when(F.col(f"`{c}`").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
        )
    return df


def read_export(spark: SparkSession, path: str, types: dict[str, str], malformed: str = "_malformed") -> DataFrame:
    """Read comma-separated exports with a header whose fields may span lines, unchanged.

    Headings name columns in lower case with underscores for blanks; columns are text unless
    ``types`` says otherwise. The column ``malformed`` holds the text of records with a wrong
    number of fields or a value that is not of its type, and is null for all others. Blanks,
    quotes, backslashes and line breaks inside fields stay as they are.
    """
    quoting = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n"}
    names = [c.strip().lower().replace(" ", "_") for c in spark.read.options(**quoting).csv(path).columns]
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in [*names, malformed])
    reader = spark.read.schema(schema).options(**quoting)
    return reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", malformed).csv(path)


# How schema_of_variant names the JSON types that fit a column; an empty or null list has no element type.
_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DOUBLE", "DECIMAL"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, required: Sequence[str] = (), malformed: str = "_malformed"
) -> DataFrame:
    """Read files that each hold one JSON array of objects, one row per object.

    ``schema`` names the keys to read and their types (text, booleans, numbers or lists of text). A
    missing key is null, unknown keys are ignored, and a null list differs from an empty one.

    The column ``malformed`` is null for good records. Elsewhere it holds the text of a record that is
    no object, lacks a value for a ``required`` key, or has a value whose JSON type does not fit, such as
    text for a boolean; all other columns are null then. A file that is not one valid JSON array makes
    one such row with its whole text; an empty file makes none. Files are parsed whole, each in one task.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.col("value")
    texts = F.from_json(text, "array<string>", strict)
    # Where an object names a key twice, the array has no values as a whole; its other records have.
    values = F.coalesce(F.from_json(text, "array<variant>", strict), F.transform(texts, F.try_parse_json))
    is_array = is_json(text) & F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("["))
    good = F.transform(F.arrays_zip(texts.alias("text"), values.alias("json")), lambda r: F.struct(F.coalesce(r["text"], F.lit("null")).alias("text"), r["json"].alias("json")))
    whole = F.array(F.struct(text.alias("text"), F.lit(None).cast("variant").alias("json")))
    files = spark.read.text(path, wholetext=True)
    records = files.select(F.inline(F.coalesce(F.when(is_array, good), whole)))

    def value(field: StructField) -> Column:
        return F.try_variant_get("json", f"$['{field.name}']", field.dataType.simpleString())

    fits = F.startswith(F.schema_of_variant("json"), F.lit("OBJECT"))
    for field in fields:
        kind = F.schema_of_variant(F.try_variant_get("json", f"$['{field.name}']", "variant"))
        named = F.regexp_replace(kind, r"\(.*\)", "")  # without the digits of a decimal number
        right = named.isin(_JSON_TYPES[field.dataType.simpleString()]) & value(field).isNotNull()
        fits &= right if field.name in required else F.coalesce(right | (kind == "VOID"), F.lit(True))
    fits = F.coalesce(fits, F.lit(False))
    return records.select(
        *[F.when(fits, value(field)).alias(field.name) for field in fields], F.when(~fits, F.col("text")).alias(malformed)
    )


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` as a file stream.

    A table stored as a folder is streamed as that folder, so part files added to it later
    arrive in later micro-batches. A table stored as one file is streamed from ``root`` with a
    file-name filter, since Spark's file stream source watches folders.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
