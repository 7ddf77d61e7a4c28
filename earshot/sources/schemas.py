"""Table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTEN = {
    "user_id": LongType(),
    "recording_msid": StringType(),
    "ts": TimestampNTZType(),
}
_VECTOR = ArrayType(FloatType())

LOG = _build_schema(**_LISTEN)
FEED = _build_schema(**_LISTEN, received_at=TimestampNTZType())
SPLIT = _build_schema(**_LISTEN, time_split=TimestampNTZType())
DICTIONARY = _build_schema(recording_msid=StringType(), recording_intid=LongType())
USER_VECTORS = _build_schema(user_id=LongType(), features=_VECTOR)
RECORDING_VECTORS = _build_schema(recording_msid=StringType(), features=_VECTOR)
CANDIDATE_LISTS = _build_schema(
    list_id=LongType(),
    model_name=StringType(),
    user_id=LongType(),
    pred_music=ArrayType(StringType()),
)
ORDERS = _build_schema(
    o_orderkey=LongType(), o_custkey=LongType(), o_orderdate=TimestampNTZType()
)
ORDER_LINES = _build_schema(l_orderkey=LongType(), l_partkey=LongType())


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the columns of ``schema``, or raise ``SchemaError`` listing every mismatch in ``source``.

    Narrow integers are widened, and dates and zoned timestamps are cast to ``timestamp_ntz`` in the
    session time zone. If ``ts`` is missing, a ``timestamp`` column is renamed to ``ts``.
    """
    if "ts" not in df.columns:
        df = df.withColumnRenamed("timestamp", "ts")
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, LongType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType, DateType))
    return actual == expected
