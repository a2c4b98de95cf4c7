"""Customer records that seem to belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.text import comparable
from bankmarts.operators.cleaning import NO_BIRTH_DATE
from bankmarts.operators.components import connected_components


def linked_customers(clienti: DataFrame) -> DataFrame:
    """Each customer's group of records that share an email address, or a name and birth date, also through others.

    A group is named by its smallest ``cliente_id``.  NULL, blank and placeholder values link
    nothing.  Records that share a value are linked to the smallest of them, not to each other,
    so a value shared by very many records gives one link per record.
    """
    named = clienti.select(
        "cliente_id",
        comparable(F.col("email")).alias("email"), comparable(F.col("nome")).alias("nome"),
        comparable(F.col("cognome")).alias("cognome"),
        F.nullif("data_nascita", F.lit(NO_BIRTH_DATE).cast("date")).cast("string").alias("nato"),
    )
    person = F.array("nome", "cognome", "nato")
    identities = F.array(
        F.when(F.col("email").isNotNull(), F.array("email")),
        F.when(~F.exists(person, F.isnull), person),
    )
    shared = named.select("cliente_id", F.explode(F.array_compact(identities)).alias("identity"))
    smallest = shared.groupBy("identity").agg(F.min("cliente_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(smallest, "identity").select("a", F.col("cliente_id").alias("b"))

    groups = connected_components(links).toDF("cliente_id", "gruppo_id")
    sizes = groups.groupBy("gruppo_id").agg(F.count("*").alias("num_clienti"))
    return (
        clienti.select("cliente_id")
        .join(groups.join(sizes, "gruppo_id"), "cliente_id", "left")
        .select(
            "cliente_id", F.coalesce("gruppo_id", "cliente_id").alias("gruppo_id"),
            F.coalesce("num_clienti", F.lit(1).cast("bigint")).alias("num_clienti"),
        )
    )
