"""Customer master data with one spelling per code and city, and without placeholder values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmarts.functions.text import composed, single_spaced

CODES = ("stato", "segmento", "genere")
PLACES = ("citta", "regione")
NAMES = ("nome", "cognome")

# An address: text, one '@', and text with a dot that is neither its first nor its last character.
EMAIL = r"^[^@ ]+@[^@ ]+\.[^@ ]+$"
# Values stored for an unknown birth date and an unknown credit score.
NO_BIRTH_DATE, NO_SCORE = "1900-01-01", 0


def _valid_values() -> dict[str, Column]:
    """The columns whose unusable values become NULL."""
    email = composed(single_spaced(F.lower("email")))
    return {
        "email": F.when(email.rlike(EMAIL), email),
        "data_nascita": F.nullif("data_nascita", F.lit(NO_BIRTH_DATE).cast("date")),
        "score_credito": F.nullif("score_credito", F.lit(NO_SCORE)),
    }


def _usual_spelling(customers: DataFrame, name: str) -> DataFrame:
    """``customers`` with values of ``name`` that differ only in case in their most frequent spelling.

    Only spellings to replace are joined back, so the joined side holds misspelt places, not customers.
    """
    by_use = Window.partitionBy(F.lower(name)).orderBy(F.desc("count"), name)
    replaced = (
        customers.where(F.col(name).isNotNull())
        .groupBy(name).count()
        .select(name, F.first(name).over(by_use).alias("usual"))
        .where(F.col(name) != F.col("usual"))
    )
    return customers.join(replaced, name, "left").withColumn(name, F.coalesce("usual", name)).drop("usual")


def clean_customers(clienti: DataFrame) -> DataFrame:
    """Every customer with tidy text, upper-case codes and NULL for unusable values.

    Codes that no mart knows stay as they are.  Cleaning a clean table changes nothing.
    """
    customers = clienti.withColumns(
        {name: composed(single_spaced(F.upper(name))) for name in CODES}
        | {name: composed(single_spaced(F.col(name))) for name in (*PLACES, *NAMES)}
        | _valid_values()
    )
    for name in PLACES:
        customers = _usual_spelling(customers, name)
    return customers.select(*clienti.columns)


def discarded_values(clienti: DataFrame) -> DataFrame:
    """``(cliente_id, colonna, valore)`` for each stored value that :func:`clean_customers` makes NULL as unusable."""
    lost = [
        F.when(F.col(name).isNotNull() & valid.isNull(),
               F.struct(F.lit(name).alias("colonna"), F.col(name).cast("string").alias("valore")))
        for name, valid in _valid_values().items()
    ]
    return clienti.select("cliente_id", F.explode(F.array_compact(F.array(*lost))).alias("lost")).select("cliente_id", "lost.*")
