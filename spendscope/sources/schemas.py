"""Record types of the landed tables and a check that binds a table to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friends", T.IntegerType()),
    ]
)

READING = T.StructType(
    [
        T.StructField("stationID", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("measure_type", T.StringType()),
        T.StructField("temperature", T.FloatType()),
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("customerID", T.IntegerType()),
        T.StructField("productID", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

PURCHASE = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("msisdn", "card_id", "province", "name", "birth_day")
    ]
)

CALL_RECORD = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("start_datetime", T.TimestampType()),
        T.StructField("par_day", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
    ]
)

MEMBER = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "age", "total")])

LINE = T.StructType([T.StructField("value", T.StringType())])

# Source types a field accepts without loss, by target type name.
_WIDENS_TO = {
    "byte": {"byte"},
    "short": {"byte", "short"},
    "integer": {"byte", "short", "integer"},
    "long": {"byte", "short", "integer", "long"},
    "float": {"byte", "short", "float"},
    "double": {"byte", "short", "integer", "float", "double"},
}


class SchemaMismatch(ValueError):
    """A table lacks a field of its record type or holds it in a narrower type."""


def _fits(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    allowed = _WIDENS_TO.get(target.typeName())
    return allowed is not None and source.typeName() in allowed


def bind_schema(df: DataFrame, record: T.StructType) -> DataFrame:
    """Check that ``df`` holds every field of ``record`` in a type that fits.

    Fails before any row is read when a field is missing or would lose
    information (text for a number, ``bigint`` for an ``int``).  Fields are
    matched by name, case-insensitively as Spark resolves them; extra columns
    are kept.  Fitting fields are cast to the record's types.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in record.fields:
        have = by_name.get(field.name.lower())
        if have is None:
            problems.append(f"missing field {field.name}")
        elif not _fits(have.dataType, field.dataType):
            problems.append(
                f"field {field.name} is {have.dataType.simpleString()}, "
                f"which does not fit {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    wanted = {f.name.lower(): f for f in record.fields}
    return df.select(
        *[
            df[f.name].cast(wanted[f.name.lower()].dataType).alias(f.name)
            if f.name.lower() in wanted and f.dataType != wanted[f.name.lower()].dataType
            else df[f.name]
            for f in df.schema.fields
        ]
    )
