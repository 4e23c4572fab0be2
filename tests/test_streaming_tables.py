"""Balances, the call archive and growing tables across restarts and replays, on files made up for the tests."""

from __future__ import annotations
from larkspur.session import work_folder
from larkspur.streaming import archive, balances, folders, ingest, upsert
from tests.test_streaming import _land, _rows


def test_every_version_is_a_plain_parquet_table(spark):
    table = f"{work_folder(spark, 't-versions')}/table"
    rows = spark.range(100).selectExpr("id % 10 AS customer_id", "id AS balance", "1L AS txns", "DATE '2023-01-01' AS last_txn_date")
    for batch in range(3):
        upsert.merge_rows(rows.where(f"balance % 3 = {batch}"), batch, table, ["customer_id"], balances.added_up, "ckpt")
    upsert.merge_rows(rows.limit(0), 3, table, ["customer_id"], balances.added_up, "ckpt")
    assert folders.committed(spark, table) == [0, 1, 2, 3]
    counts_of = lambda n: _rows(spark.read.parquet(folders.committed_path(spark, table, n)), "customer_id", "txns")
    assert counts_of(0) == [(i, 4 if i % 3 == 0 else 3) for i in range(10)]
    assert counts_of(3) == counts_of(2) == [(i, 10) for i in range(10)]


def test_number_types_come_from_the_first_file(spark):
    base = work_folder(spark, "t-types")
    run = lambda: ingest.ingest_available(spark, f"{base}/in", f"{base}/out", f"{base}/state", mode=ingest.IGNORE, output_format="parquet")
    _land(spark, f"{base}/in/1.csv", "a,b,c,d\n1,1.5,x,\n,2,3,\n")
    run()
    _land(spark, f"{base}/in/2.csv", "a,b,c,d\n1.5,-3e2,,7\n2,NaN,y,\n")
    run()
    assert ingest.stored_schema(spark, f"{base}/state") == [("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "string")]
    got = ingest.read_ingested(spark, f"{base}/out", f"{base}/state", output_format="parquet")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 1.5, "x", None), (None, 2.0, "3", None), (None, -300.0, None, "7"), (2, None, "y", None)], key=str)
