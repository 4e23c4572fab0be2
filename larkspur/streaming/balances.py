"""Customer balances kept up to date from transaction files as they land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.expressions import signed_amount
from larkspur.plans.bank import split_transactions
from larkspur.streaming import folders, sinks, upsert


def added_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key from rows that each carry a part of its balance."""
    return rows.groupBy(*keys).agg(F.sum("balance").alias("balance"), F.sum("txns").alias("txns"),
                                   F.max("last_txn_date").alias("last_txn_date"))


def start_balances(txns: DataFrame, table_dir: str, rejected_dir: str, checkpoint_dir: str,
                   every: str | None = None) -> StreamingQuery:
    """Add each micro-batch of transactions to the table (customer_id, balance, txns, last_txn_date).

    Rows without a real date, a known type or an amount are written to
    ``rejected_dir`` with their reason, one committed folder per batch. A batch
    replayed after a failure finds both of its outcomes committed and changes
    nothing. Read the table with :func:`larkspur.streaming.upsert.read_table_version`.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid, rejected = split_transactions(batch)
        if not folders.is_committed(session, rejected_dir, batch_id):
            path = folders.attempt_path(rejected_dir, batch_id)
            rejected.write.parquet(path)
            folders.commit(session, rejected_dir, batch_id, path)
        parts = valid.select("customer_id", signed_amount("txn_type", "txn_amount").alias("balance"),
                             F.lit(1).cast("long").alias("txns"), F.col("txn_date").alias("last_txn_date"))
        upsert.merge_rows(parts, batch_id, table_dir, ["customer_id"], added_up, checkpoint_dir)

    return sinks.start_batch_callback(txns, add, checkpoint_dir, every)
