"""Jobs that store clean transactions and reconciled balances, each with the table of its exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankmarts.operators.balances import balance_reconciliation
from bankmarts.operators.settlement import contradictory_transactions, settled_transactions
from bankmarts.sources.raw import Target, read_table, write_table

SETTLED, CONTRADICTORY = "movimenti_definitivi", "movimenti_contraddittori"
RECONCILED, UNBALANCED = "riconciliazione_saldi", "periodi_non_quadrati"


def settle_transactions(movimenti: DataFrame, target: Target) -> DataFrame:
    """Write one row per transaction, and all rows of contradictory ids to a table of their own.

    Every transaction id ends up in exactly one of the two.  Returns the first, read back.
    """
    write_table(settled_transactions(movimenti), target, SETTLED)
    write_table(contradictory_transactions(movimenti), target, CONTRADICTORY)
    return read_table(movimenti.sparkSession, target, SETTLED)


def reconcile_balances(saldi_conti: DataFrame, movimenti: DataFrame, target: Target) -> DataFrame:
    """Write every account's periods between snapshots, and those that do not balance once more.

    Returns the table of all periods, read back.
    """
    write_table(balance_reconciliation(saldi_conti, movimenti), target, RECONCILED)
    periods = read_table(movimenti.sparkSession, target, RECONCILED)
    write_table(periods.where("scostamento <> 0"), target, UNBALANCED)
    return periods
