"""Numeric report expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int = 2) -> Column:
    """Scale by ``10**places``, round half to even, scale back (0.125 gives 0.12)."""
    scale = float(10**places)
    return F.rint(col * scale) / scale


def classify_direction(inbound: Column, outbound: Column) -> Column:
    """``OUT`` when in < out, ``IN`` when in > out, otherwise (equal or a null) ``SAME``."""
    return F.when(inbound < outbound, "OUT").when(inbound > outbound, "IN").otherwise("SAME")


def directional_ratio(flag: Column, inbound: Column, outbound: Column, capacity: Column) -> Column:
    """Outbound over capacity when ``flag`` is ``O``, else inbound over capacity.

    Null when capacity is 0 or null; not capped at 1.
    """
    load = F.when(flag == "O", outbound).otherwise(inbound)
    return F.try_divide(load.cast("double"), F.when(capacity != 0, capacity))
