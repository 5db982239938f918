"""In-memory size estimates for deciding whether a table can be broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trigraph.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS

# Spark allocates a word of this many bytes per value, holding a number or an offset to variable-length data.
_WORD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column | int:
    """Estimate a row's in-memory size in bytes: an ``int`` for fixed-width schemas, otherwise a ``Column``."""
    return _estimate_value_bytes(struct("*"), df.schema)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that sums :func:`estimate_row_bytes` over ``df``."""
    return coalesce(F.sum(lit(estimate_row_bytes(df))), lit(0))


def can_broadcast(df: DataFrame, num_rows: int, total_bytes: int | None = None) -> bool:
    """Check whether a table of at most ``num_rows`` rows and ``total_bytes`` bytes is within both broadcast limits.

    If ``total_bytes`` is omitted, variable-length rows are scanned to measure it, but only if the row limit is met.
    """
    if num_rows > BROADCAST_ROWS.of(df):
        return False
    if total_bytes is None:
        row_size = estimate_row_bytes(df)
        total_bytes = (
            num_rows * row_size
            if isinstance(row_size, int)
            else df.agg(estimate_total_bytes(df)).first()[0]
        )
    return total_bytes <= BROADCAST_BYTES.of(df)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return _WORD_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        payload_bytes = _estimate_element_bytes(value, dtype.elementType)
    elif isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        return _WORD_BYTES
    return _WORD_BYTES + coalesce(payload_bytes.cast("bigint"), lit(0))


def _estimate_element_bytes(array: Column, dtype: DataType) -> Column:
    if isinstance(element_bytes := _estimate_value_bytes(array[0], dtype), int):
        return array_size(array).cast("bigint") * element_bytes
    return aggregate(
        array,
        lit(0).cast("bigint"),
        lambda acc, element: acc + _estimate_value_bytes(element, dtype),
    )
