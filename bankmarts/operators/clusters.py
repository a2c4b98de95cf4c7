"""Groups of customers that the data itself suggests."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.dates import DateLike
from bankmarts.operators.customers import transaction_kpis


def _measure(value: Column) -> Column:
    """An amount or count on a logarithmic scale; NULL and negative values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def customer_clusters(
    clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, as_of: DateLike, k: int = 5
) -> DataFrame:
    """Each customer's cluster, from 1 to ``k``, by assets and by the transactions of the 12 months before ``as_of``.

    The four measures weigh the same: each is scaled to mean 0 and deviation 1.  Cluster numbers
    carry no meaning or order.  With fewer than ``k`` different customers some clusters stay empty.
    """
    measures = {
        "patrimonio": _measure(F.col("aum")),
        "movimenti": _measure(F.col("num_movimenti_12m")),
        "entrate": _measure(F.col("tot_entrate_12m")),
        "uscite": _measure(-F.col("tot_uscite_12m")),
    }
    customers = clienti.select("cliente_id", "aum").join(
        transaction_kpis(movimenti, conti, as_of), "cliente_id", "left"
    ).select("cliente_id", *(column.alias(name) for name, column in measures.items()))
    rows = VectorAssembler(inputCols=list(measures), outputCol="measures").transform(customers).select(
        "cliente_id", "measures"
    ).checkpoint()
    if rows.isEmpty():
        return rows.select("cliente_id", F.lit(1).alias("cluster"))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True, withStd=True).fit(rows)
    scaled = scaler.transform(rows).select("cliente_id", "features")
    # The block solver fails where there are fewer different rows than clusters.
    model = KMeans(k=k, seed=1, maxIter=100, tol=1e-6, solver="row").fit(scaled)
    return model.transform(scaled).select("cliente_id", (F.col("prediction") + 1).alias("cluster"))
