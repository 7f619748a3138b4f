"""Price and volume coercions.

Two cent-rounding rules exist in the data flow and both are kept:

* the daily load rounds the exact binary value of a price to cents, exact ties to
  even (2.675 is stored as 2.67499999... and gives 2.67; 0.125 gives 0.12);
* quotes round ``x * 100`` as computed in double arithmetic, half to even, then
  divide by 100 (2.675 * 100 evaluates to 267.5, which gives 2.68).

Spark's ``round`` and ``bround`` round the shortest decimal text of a double and
match neither, so both rules are written with ``rint``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1, used to split a double into two halves
# whose products with 100 are exact (Dekker's exact product).
_SPLIT = 134217729.0


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def cents_exact(x: Column) -> Column:
    """Round to cents from the exact binary value, exact ties to even; NaN gives null."""
    x = nan_to_null(x)
    p = x * F.lit(100.0)
    r = F.rint(p)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    # exact error of the rounded product p = x * 100
    err = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    apparent_tie = F.abs(p - r) == F.lit(0.5)
    settled = F.when(apparent_tie & (err != F.lit(0.0)), p + F.lit(0.5) * F.signum(err)).otherwise(r)
    return settled / F.lit(100.0)


def cents_quote(x: Column) -> Column:
    """Round ``x * 100`` half to even in double arithmetic, then divide by 100; NaN stays NaN."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def volume_or_zero(v: Column) -> Column:
    """Volume as an integer truncated toward zero; NaN, null or out of range gives 0."""
    return F.coalesce(v.try_cast("bigint"), F.lit(0).cast("bigint"))


def volume_truncated(v: Column) -> Column:
    """Volume as an integer truncated toward zero; NaN or null gives null."""
    return v.try_cast("bigint")


def is_missing(x: Column) -> Column:
    """True when a double is null or NaN."""
    return x.isNull() | F.isnan(x)
