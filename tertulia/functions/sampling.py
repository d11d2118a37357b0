"""Seeded hash sampling.

``uniform_draw(seed, key)`` maps a row key to a number in [0, 1): the first
eight hex digits of MD5 of ``"<seed>:<key>"`` read as an unsigned integer and
divided by 2**32.  A row is kept when the draw is below the fraction.  The
draw depends only on the key, so samples do not change with partitioning or
row order, copies of one key are kept or dropped together, and samples with
a smaller fraction and the same seed are subsets of larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(seed: int | str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def keep(seed: int | str, key: Column, fraction: Column | float) -> Column:
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return uniform_draw(seed, key) < frac
