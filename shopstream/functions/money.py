"""Money aggregates that do not depend on row order.

Amounts are doubles holding cents. Summing doubles gives answers that change
with partitioning; casting each amount to a wide decimal first makes the sum
exact and associative, so any split of the input adds up to the same total.
A group holding an amount that the decimal can't hold (not finite, or 1e28 and
up), or whose sum it can't hold, falls back to the plain double sum, so no amount
ever leaves a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"


def exact_sum_decimal(x: Column) -> Column:
    """Exact decimal sum of the non-null amounts; null when there are none or the decimal can't hold them."""
    return F.when(F.count_if(x.isNotNull() & x.try_cast(EXACT).isNull()) == 0, F.try_sum(x.try_cast(EXACT)))


def exact_sum(x: Column) -> Column:
    """Sum of the non-null amounts: added exactly as decimals, rounded once to a double."""
    return F.coalesce(exact_sum_decimal(x).cast("double"), F.sum(x))


def exact_avg(x: Column) -> Column:
    """Mean of the non-null amounts (null when there are none)."""
    return exact_sum(x) / F.count(x)


def dollars(amount_decimal: Column) -> Column:
    """'$1,234.50': rounded half-up to cents, comma thousands separators."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount_decimal, 2), 2))
