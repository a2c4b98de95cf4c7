"""Exact money aggregation on whole cents.

Amounts are DECIMAL(18,2).  Spark sums them into DECIMAL(28,2) buffers, which
do not fit in 64 bits and are stored and updated as byte arrays; on the
transaction table that is the most expensive part of every aggregate.  Sums
over transaction rows therefore add two BIGINT halves of the cent amounts and
join them into one DECIMAL per group.  Neither half can overflow before a
group holds eight billion rows, however large their amounts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"

LOW_BITS = 30


def to_cents(amount: Column) -> Column:
    """A DECIMAL(18,2) amount as an exact whole number of cents (BIGINT); NULL stays NULL."""
    return (amount * 100).cast("bigint")


def sum_cents(cents: Column) -> Column:
    """The sum of BIGINT cents over a group's rows, as an exact DECIMAL(28,2) amount."""
    high = F.sum(F.shiftright(cents, LOW_BITS)).cast("decimal(19,0)")
    low = F.sum(cents.bitwiseAND(F.lit((1 << LOW_BITS) - 1).cast("bigint"))).cast("decimal(19,0)")
    return as_amount(high * F.lit(Decimal(1 << LOW_BITS) / 100) + low * F.lit(Decimal("0.01")))


def as_amount(total: Column) -> Column:
    """A sum of DECIMAL(28,2) amounts, which Spark widens, as DECIMAL(28,2) again."""
    return total.cast(MONEY_SUM)


def mean_amount(total: Column, count: Column) -> Column:
    """Mean amount as the DOUBLE of the exact total over the count; NULL for no amounts."""
    return F.try_divide(as_amount(total).cast("double"), count.cast("double"))
