"""User-rating arithmetic, kept in whole numbers so equal ratings compare equal.

Weighted likes are ``recommendations * 1.1`` for an editors' pick and
``recommendations * 1`` otherwise; they are carried in tenths. The rating is
``0.3 * likes + 0.7 * replies``, carried in hundredths:
``0.3 * tenths / 10 = 3 * tenths / 100`` and ``0.7 * replies = 70 * replies / 100``.
These whole numbers are held as DOUBLE: exact up to 2**53, and unlike BIGINT they
never overflow on absurd input. The end result is a single correctly rounded
division, so ``0.3 * 7`` and ``0.7 * 3`` give the same 2.1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentpulse.functions.time import as_col

# Weights of the rating, in hundredths of the likes (tenths) and reply terms.
LIKES_WEIGHT_PER_TENTH = 3
REPLIES_WEIGHT_HUNDREDTHS = 70
# Editors' pick bonus: 1.1 times the likes, as 11 tenths against 10.
PICK_TENTHS = 11
PLAIN_TENTHS = 10


def likes_tenths(recommendations: str | Column = "recommendations",
                 editors_selection: str | Column = "editors_selection") -> Column:
    pick = F.coalesce(as_col(editors_selection), F.lit(False))
    return as_col(recommendations).cast("double") * F.when(pick, F.lit(float(PICK_TENTHS))).otherwise(F.lit(float(PLAIN_TENTHS)))


def weighted(recommendations: str | Column = "recommendations",
             editors_selection: str | Column = "editors_selection") -> Column:
    """One row's likes: the plain DOUBLE product, not rounded to tenths."""
    pick = F.coalesce(as_col(editors_selection), F.lit(False))
    return as_col(recommendations).cast("double") * F.when(pick, F.lit(1.1)).otherwise(F.lit(1.0))


def rating_hundredths(tenths: str | Column, replies: str | Column) -> Column:
    return (as_col(tenths) * F.lit(float(LIKES_WEIGHT_PER_TENTH))
            + as_col(replies).cast("double") * F.lit(float(REPLIES_WEIGHT_HUNDREDTHS)))


def tenths_to_double(c: str | Column) -> Column:
    return as_col(c).cast("double") / F.lit(10.0)


def hundredths_to_double(c: str | Column) -> Column:
    return as_col(c).cast("double") / F.lit(100.0)
