"""The churn model against what customers did in the six months that it predicts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from bankmarts.operators import churn_model
from bankmarts.plans.jobs import PREDICTED_AS_OF
from bankmarts.sources.raw import read_raw_table, read_raw_tables
from tests.conftest import raw_dir


def predicted(raw, variazioni):
    return churn_model.churn_prediction(
        raw.clienti, variazioni, raw.conti, raw.movimenti, raw.reclami, PREDICTED_AS_OF
    )


def test_predictions_are_closer_than_the_mean_and_read_no_later_rows(spark):
    folder = raw_dir("sf0.1")
    raw, variazioni = read_raw_tables(spark, folder), read_raw_table(spark, folder, "variazioni_clienti")
    closed = variazioni.where(
        (F.col("stato") == "CHIUSO") & F.col("data_variazione").between("2024-07-01", "2024-12-30")
    ).select("cliente_id", F.lit(1.0).alias("outcome")).distinct()
    scores = predicted(raw, variazioni).join(closed, "cliente_id", "left").fillna(0.0, ["outcome"]).toPandas()
    assert scores["cliente_id"].is_unique and scores["probabilita"].between(0, 1).all()
    rate = scores["outcome"].mean()
    assert 0 < rate and ((scores["probabilita"] - scores["outcome"]) ** 2).mean() < rate * (1 - rate)

    raw = replace(
        raw,
        movimenti=raw.movimenti.where(F.col("data_operazione") <= PREDICTED_AS_OF),
        reclami=raw.reclami.where(F.col("data_apertura") <= PREDICTED_AS_OF),
    )
    earlier = predicted(raw, variazioni.where(F.col("data_variazione") <= PREDICTED_AS_OF)).toPandas()
    both = scores.merge(earlier, on="cliente_id")
    assert len(both) == len(scores) == len(earlier)
    assert (both["probabilita_x"] - both["probabilita_y"]).abs().max() < 1e-6


def test_nothing_to_learn_from_gives_zero(spark):
    folder = raw_dir("sf0.001")
    raw, variazioni = read_raw_tables(spark, folder), read_raw_table(spark, folder, "variazioni_clienti")
    scores = predicted(raw, variazioni.limit(0))
    assert scores.where("probabilita <> 0").count() == 0 < scores.count()
