"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonicalize_place(col: Column, token: str = "London") -> Column:
    """A place containing ``token`` (case-sensitive) becomes exactly ``token``.

    Any other place has every hyphen replaced by one space and is otherwise kept as it is:
    no trimming, case kept. Null stays null.
    """
    return F.when(col.contains(token), F.lit(token)).otherwise(F.translate(col, "-", " "))


def extract_year(col: Column) -> Column:
    """The four digits at the very start of the text as an integer, else 0.

    ``1879 [1878]`` gives 1879, ``1860-63`` gives 1860, ``12345`` gives 1234; ``[1878]``,
    ``c. 1870``, a leading blank and null give 0.
    """
    digits = F.regexp_extract(col, r"^([0-9]{4})", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def format_label(*parts: Column, sep: str = "\n") -> Column:
    """Join label parts with ``sep``; null when any part is null."""
    out = parts[0]
    for part in parts[1:]:
        out = F.concat(out, F.lit(sep), part)
    return out


def is_json(col: Column) -> Column:
    """True if the text is one JSON value and nothing else; false for null.

    The parser accepts text after a value, so the text must also hold as the only element of an
    array and as the only field of an object. Field types play no part.
    """
    strict = {"allowSingleQuotes": "false"}
    alone = F.size(F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", strict)) == 1
    inside = F.from_json(F.concat(F.lit('{"v":'), col, F.lit("}")), "struct<v:string>", strict)["v"].isNotNull()
    return F.coalesce(alone & inside, F.lit(False))
