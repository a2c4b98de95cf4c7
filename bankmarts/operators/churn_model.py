"""How likely each open customer is to close soon, learned from customers that closed before.

The same facts are taken as of several dates: the reporting date, for the customers to
score, and earlier ones, for which the reporting date already knows who closed.  Only dated
facts are used, each up to its own date; the present status or balance would give the
outcome away.  A logistic regression learns from the earlier dates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import DateLike, date_col, months_back

# Months from a date to the outcome that is predicted for it.
HORIZON = 6
# How many months before the reporting date the facts to learn from are taken; each outcome is known by then.
LEARNED = (HORIZON, 2 * HORIZON)

FACTS = ("anzianita", "conti", "recenti", "precedenti", "calo", "reclami", "variazioni", "sospeso", "da_variazione")


def _between(day: str, after: Column, until: Column) -> Column:
    return (F.col(day) > after) & (F.col(day) <= until)


def _as_of_each(table: DataFrame, dates: dict[int, Column], key: str, measures) -> DataFrame:
    """Per ``key``: the ``measures(date)`` of each date as ``NAME_MONTHS`` columns, from one pass over the table."""
    return table.groupBy(key).agg(*(
        column.alias(f"{name}_{back}") for back, date in dates.items() for name, column in measures(date).items()
    ))


def customer_facts(
    clienti: DataFrame, variazioni_clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, reclami: DataFrame,
    as_of: DateLike,
) -> DataFrame:
    """One row per customer and date on which it was open: its facts up to then, and whether it closed after.

    ``mesi_prima`` is 0 for the reporting date, whose ``chiuso`` is not yet known and always 0.
    Transactions are counted per account before they meet their owners.
    """
    dates = {back: months_back(as_of, back) for back in (0, *LEARNED)}

    def activity(date: Column) -> dict[str, Column]:
        return {
            "recenti": F.count_if(_between("data_operazione", F.add_months(date, -3), date)),
            "precedenti": F.count_if(_between("data_operazione", F.add_months(date, -6), F.add_months(date, -3))),
        }

    def changes(date: Column) -> dict[str, Column]:
        known = F.when(F.col("data_variazione") <= date, F.col("data_variazione"))
        closed = F.col("stato") == codes.CUSTOMER_CLOSED
        later = _between("data_variazione", date, F.least(F.add_months(date, HORIZON), date_col(as_of)))
        return {
            "variazioni": F.count_if(known.isNotNull()),
            "ultima": F.max(known),
            "stato": F.max_by(F.col("stato"), known),
            "chiuso": F.count_if(closed & later),
        }

    oldest = months_back(as_of, LEARNED[-1] + 6)
    per_account = _as_of_each(
        movimenti.where(_between("data_operazione", oldest, date_col(as_of))), dates, "conto_id", activity
    )
    names = [f"{name}_{back}" for back in dates for name in ("recenti", "precedenti")]
    moved = conti.select("conto_id", "cliente_id").join(per_account, "conto_id").groupBy("cliente_id").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    opened = _as_of_each(conti, dates, "cliente_id", lambda date: {"conti": F.count_if(F.col("data_apertura") <= date)})
    filed = _as_of_each(
        reclami, dates, "cliente_id",
        lambda date: {"reclami": F.count_if(_between("data_apertura", F.add_months(date, -12), date))},
    )
    history = _as_of_each(variazioni_clienti, dates, "cliente_id", changes)
    customers = clienti.select("cliente_id", "data_apertura")
    for table in (moved, opened, filed, history):
        customers = customers.join(table, "cliente_id", "left")

    def count(name: str, back: int) -> Column:
        return F.log1p(F.coalesce(F.col(f"{name}_{back}"), F.lit(0)).cast("double"))

    def facts(back: int, date: Column) -> Column:
        since = F.least(F.months_between(date, F.coalesce(f"ultima_{back}", "data_apertura")), F.lit(24.0))
        return F.struct(
            F.lit(back).alias("mesi_prima"),
            ((F.col("data_apertura") <= date) & F.coalesce(F.col(f"stato_{back}") != codes.CUSTOMER_CLOSED, F.lit(True))).alias("aperto"),
            (F.coalesce(F.col(f"chiuso_{back}"), F.lit(0)) > 0).cast("double").alias("chiuso"),
            F.log1p(F.greatest(F.months_between(date, "data_apertura"), F.lit(0.0))).alias("anzianita"),
            *(count(name, back).alias(name) for name in ("conti", "recenti", "precedenti", "reclami", "variazioni")),
            (count("precedenti", back) - count("recenti", back)).alias("calo"),
            F.coalesce((F.col(f"stato_{back}") == codes.CUSTOMER_SUSPENDED).cast("double"), F.lit(0.0)).alias("sospeso"),
            since.alias("da_variazione"),
        )

    each = F.explode(F.array(*(facts(back, date) for back, date in dates.items())))
    return customers.select("cliente_id", each.alias("f")).select("cliente_id", "f.*").where("aperto").drop("aperto")


def churn_prediction(
    clienti: DataFrame, variazioni_clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, reclami: DataFrame,
    as_of: DateLike,
) -> DataFrame:
    """Each open customer's probability of closing within six months after ``as_of``.

    Nothing dated after ``as_of`` is read.  Without earlier customers to learn from the probability is 0.
    """
    rows = customer_facts(clienti, variazioni_clienti, conti, movimenti, reclami, as_of)
    rows = VectorAssembler(inputCols=list(FACTS), outputCol="facts").transform(rows).select(
        "cliente_id", "mesi_prima", "chiuso", "facts"
    ).checkpoint()
    current, learned = rows.where("mesi_prima = 0"), rows.where("mesi_prima > 0")
    if not learned.where("chiuso = 1").take(1):
        return current.select("cliente_id", F.lit(0.0).alias("probabilita"))
    model = LogisticRegression(featuresCol="facts", labelCol="chiuso", regParam=1e-4, maxIter=50).fit(learned)
    return model.transform(current).select(
        "cliente_id", vector_to_array("probability")[1].alias("probabilita")
    )
