"""Seeded, always-positive coordinate shifts for stand-in trips.

Each coordinate of a point moves by ``d / 10000`` degrees, ``d`` an integer
from 20 to 100.  ``d`` comes from integer modular arithmetic over the trip
id, the copy number, the axis and a seed, so it does not depend on
partitioning or execution order and can be recomputed in plain SQL:

    h1 = (id * 48271 + copy * 69621 + axis * 40692 + seed * 16807) mod 2147483647
    h2 = (h1 * 48271) mod 2147483647
    d  = 20 + h2 mod 81

Axes: 0 origin longitude, 1 origin latitude, 2 destination longitude,
3 destination latitude.  No wrapping at 180 degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 2
MODULUS = 2147483647
AXES = {"origin_lon": 0, "origin_lat": 1, "destination_lon": 2, "destination_lat": 3}


def jitter_steps(trip_id: Column, axis: int, seed: int = DEFAULT_SEED, copy: Column | int = 0) -> Column:
    """The integer ``d`` in 20..100 for one coordinate."""
    copy_col = copy if isinstance(copy, Column) else F.lit(copy)
    mixed = (
        F.pmod(trip_id.cast("long"), F.lit(MODULUS)) * 48271  # reduced first: any id fits
        + copy_col.cast("long") * 69621
        + F.lit(axis * 40692 + seed * 16807)
    )
    h1 = F.pmod(mixed, F.lit(MODULUS))
    h2 = F.pmod(h1 * 48271, F.lit(MODULUS))
    return F.lit(20) + F.pmod(h2, F.lit(81))


def jittered(value: Column, trip_id: Column, axis: int, seed: int = DEFAULT_SEED, copy: Column | int = 0) -> Column:
    """``value`` shifted by its seeded step; null stays null."""
    return value + jitter_steps(trip_id, axis, seed, copy) / F.lit(10000.0)
