"""Readers: trimming, declared and inferred schemas, binding by name, Avro round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larkspur.plans import users
from larkspur.session import work_folder
from larkspur.sources.json import RecordMismatch, can_up_cast, typed_records
from larkspur.streaming import folders


def _write(spark, path: str, text: str) -> str:
    folders.write_text(spark, path, text)
    return path


def test_up_cast_rules():
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType
    assert can_up_cast(IntegerType(), LongType()) and can_up_cast(LongType(), DoubleType())
    assert not can_up_cast(DoubleType(), LongType()) and not can_up_cast(StringType(), LongType())


def test_avro_round_trip_keeps_nulls_empties_and_repeats(spark):
    cols = "username string, favouriteNumber long, interests array<string>"
    people = spark.createDataFrame([("a", None, []), ("b", -3, ["x", "x", "y"]), ("ü", 7, ["é"])], cols)
    back = users.users_avro_roundtrip(spark, people, work_folder(spark, "t-avro"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, people.collect()))


@pytest.mark.parametrize("query,column,key,probs", [
    ("bank", "txn_amount", "txn_type", (0.8, 0.95)),
    ("fire", "Delay", "CallType", (0.8, 0.95)),
    ("device", "c02_level", "cca3", (0.8, 0.95)),
])
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, query, column, key, probs, size):
    from larkspur.plans import bank, devices, incidents
    from tests.conftest import tables_dir

    folder = tables_dir(size)
    run = {"bank": (bank.bank_txn_amount_quantiles_approx, "customer_transactions"),
           "fire": (incidents.fire_delay_quantiles_approx, "fire_calls"),
           "device": (devices.device_c02_quantiles_approx, "device_readings")}[query]
    answers = {r[key]: (r.q80, r.q95) for r in run[0](spark, folder).collect()}
    raw = spark.read.parquet(os.path.join(folder, f"{run[1]}.parquet"))
    if query == "bank":
        raw = raw.withColumn(key, F.trim(key)).where(F.col(key).isin("deposit", "purchase", "withdrawal"))
    values = {}
    for r in raw.where(F.col(column).isNotNull()).select(key, column).collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(answers) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, answer in zip(probs, answers[k]):
            ranks = [i + 1 for i, v in enumerate(vs) if v == answer]
            # No rank is near enough to 0.8 * n for n below 4; there the nearest one counts.
            allowed = 0.5 if p == 0.8 and n < 4 else 0.1 * n + 1e-9
            assert ranks and min(abs(r - p * n) for r in ranks) <= allowed, (k, p, answer)


def test_records_refuse_decimals_for_doubles(spark):
    path = _write(spark, f"{work_folder(spark, 't-lossy')}/d.json", '{"latitude": 12.345678901234567890123}\n')
    df = spark.read.option("prefersDecimal", True).json(path)
    with pytest.raises(RecordMismatch):
        typed_records(df, StructType([StructField("latitude", DoubleType())]))
