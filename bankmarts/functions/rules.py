"""Business rules of the marts, as Column expressions.

Every rule is built from Spark's built-in expressions, so it stays inside
whole-stage code generation and can be used in ``select``, ``withColumn`` or
``agg``.  Classification rules are first-match-wins chains with no NULL
branch: a NULL input falls through to the last class.  Thresholds are keyword
arguments whose defaults are the bank's published cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import DateLike, months_back

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def value_tier(
    aum: ColumnOrName,
    *,
    high: float = 500_000,
    mid: float = 100_000,
    affluent: float = 10_000,
) -> Column:
    """Assets under management class: HIGH_VALUE, MID_VALUE, MASS_AFFLUENT or MASS.

    Thresholds are inclusive; a NULL ``aum`` is MASS.
    """
    a = _c(aum)
    return (
        F.when(a >= high, "HIGH_VALUE")
        .when(a >= mid, "MID_VALUE")
        .when(a >= affluent, "MASS_AFFLUENT")
        .otherwise("MASS")
    )


def complaint_churn_risk(
    high_priority: ColumnOrName,
    total: ColumnOrName,
    *,
    high_min: int = 2,
    medium_min: int = 3,
    low_min: int = 1,
) -> Column:
    """Churn risk from complaint counts: HIGH, MEDIUM, LOW or NONE; NULL counts read as 0."""
    hp = F.coalesce(_c(high_priority), F.lit(0))
    n = F.coalesce(_c(total), F.lit(0))
    return (
        F.when(hp >= high_min, "HIGH")
        .when(n >= medium_min, "MEDIUM")
        .when(n >= low_min, "LOW")
        .otherwise("NONE")
    )


def engagement_status(
    last_date: ColumnOrName,
    count_12m: ColumnOrName,
    as_of: DateLike,
    *,
    inactive_months: int = 6,
    very_active_min: int = 50,
    active_min: int = 10,
) -> Column:
    """Transaction engagement on ``as_of``.

    DORMANT without a transaction in the window (NULL last date); INATTIVO if
    the last one is strictly before ``as_of`` less six months; then by count:
    MOLTO_ATTIVO, ATTIVO, POCO_ATTIVO.  Recency is tested before frequency.
    """
    last = _c(last_date)
    n = _c(count_12m)
    return (
        F.when(last.isNull(), "DORMANT")
        .when(last < months_back(as_of, inactive_months), "INATTIVO")
        .when(n >= very_active_min, "MOLTO_ATTIVO")
        .when(n >= active_min, "ATTIVO")
        .otherwise("POCO_ATTIVO")
    )


def performance_tier(
    active: ColumnOrName,
    satisfaction: ColumnOrName,
    *,
    star_min: int = 30,
    star_satisfaction: float = 3.5,
    growing_min: int = 15,
    niche_min: int = 5,
) -> Column:
    """Package class from active customers and mean complaint satisfaction.

    STAR needs both thresholds; NULLs fall through, so 30 active customers
    without any rating are GROWING and an empty package is UNDERPERFORMING.
    """
    a = _c(active)
    s = _c(satisfaction)
    return (
        F.when((a >= star_min) & (s >= star_satisfaction), "STAR")
        .when(a >= growing_min, "GROWING")
        .when(a >= niche_min, "NICHE")
        .otherwise("UNDERPERFORMING")
    )


def recurring_revenue(customers: ColumnOrName, fee: ColumnOrName, months: int = 1) -> Column:
    """Fee revenue of all customers (closed included) over ``months`` months.

    Exact decimal arithmetic; NULL when either factor is NULL.
    """
    revenue = _c(customers) * _c(fee)
    return revenue if months == 1 else revenue * months


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Real division that is NULL when the denominator is 0 or any side is NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def churn_rate(churned: ColumnOrName, total: ColumnOrName) -> Column:
    """Closed customers over all customers, a fraction from 0 to 1."""
    return ratio(churned, total)


def complaints_per_customer(complaints: ColumnOrName, total: ColumnOrName) -> Column:
    """Complaints over all customers of a package."""
    return ratio(complaints, total)


def acceptance_rate(esito: ColumnOrName = "esito", stato: ColumnOrName = "stato") -> Column:
    """Aggregate: accepted complaints over closed complaints; may exceed 1.

    Accepted complaints need not be closed, so the ratio is not clamped.
    """
    return ratio(
        F.count_if(_c(esito) == codes.COMPLAINT_ACCEPTED),
        F.count_if(_c(stato) == codes.COMPLAINT_CLOSED),
    )


def digital_share(canale: ColumnOrName = "canale") -> Column:
    """Aggregate: rows whose channel is digital over all rows.

    Unlisted and NULL channels stay in the denominator.
    """
    return ratio(F.count_if(_c(canale).isin(*codes.DIGITAL_CHANNELS)), F.count(F.lit(1)))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: mean of the non-NULL values, from an exact sum.

    Summing a DECIMAL exactly and dividing once as DOUBLE gives a result that
    does not depend on how rows were split into partitions.
    """
    v = _c(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def mean_of_parts(part_sum: ColumnOrName, part_count: ColumnOrName) -> Column:
    """Aggregate: the exact mean, given per-group partial sums and counts."""
    return F.try_divide(F.sum(_c(part_sum)).cast("double"), F.sum(_c(part_count)).cast("double"))
