"""Column functions. Each returns a Spark ``Column`` built from native expressions only."""

from tessera.functions.text import canonicalize_place, extract_year, format_label, is_json
from tessera.functions.calendar import is_weekend, parse_dmy, parse_minutes, week_end
from tessera.functions.geo import outer_ring, parse_geo_point, parse_number
from tessera.functions.numeric import classify_direction, directional_ratio, round_half_even

__all__ = [
    "canonicalize_place",
    "extract_year",
    "format_label",
    "is_json",
    "parse_dmy",
    "parse_minutes",
    "is_weekend",
    "week_end",
    "parse_geo_point",
    "parse_number",
    "outer_ring",
    "round_half_even",
    "classify_direction",
    "directional_ratio",
]
