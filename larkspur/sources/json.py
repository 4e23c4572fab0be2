"""JSON-lines readers and the check that binds inferred JSON to a declared record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

# Numeric types in widening order: a value moves right without loss of range.
_NUMERIC_ORDER = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


class RecordMismatch(ValueError):
    """The data cannot be bound to the declared record without loss."""


def json_scan_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines bound to ``schema`` by field name, arrays included."""
    return spark.read.schema(schema).json(path)


def json_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from every line."""
    return spark.read.json(path)


def _rank(t: DataType) -> int | None:
    for i, cls in enumerate(_NUMERIC_ORDER):
        if isinstance(t, cls):
            return i
    return None


def can_up_cast(source: DataType, target: DataType) -> bool:
    """True when every ``source`` value converts to ``target`` without truncation or text parsing."""
    if source == target or isinstance(source, NullType):
        return True
    rs, rt = _rank(source), _rank(target)
    if rs is not None and rt is not None:
        return rs <= rt
    if isinstance(target, StringType) and isinstance(source, AtomicType):
        return True
    if isinstance(source, DateType) and isinstance(target, TimestampType):
        return True
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return can_up_cast(source.elementType, target.elementType)
    return False


def typed_records(df: DataFrame, record: StructType, case_sensitive: bool = False) -> DataFrame:
    """Bind ``df`` to ``record`` by field name, refusing missing fields and narrowing casts.

    The check is on the schema alone (no data is read); binding is a single
    projection in the record's field order.
    """
    def norm(name: str) -> str:
        return name if case_sensitive else name.lower()

    have = {norm(f.name): f for f in df.schema.fields}
    problems = []
    columns = []
    for field in record.fields:
        found = have.get(norm(field.name))
        if found is None:
            problems.append(f"missing field {field.name}")
            continue
        if not can_up_cast(found.dataType, field.dataType):
            problems.append(f"{field.name}: {found.dataType.simpleString()} cannot be safely "
                            f"cast to {field.dataType.simpleString()}")
            continue
        columns.append(F.col(found.name).cast(field.dataType).alias(field.name))
    if problems:
        raise RecordMismatch("; ".join(problems))
    return df.select(*columns)
