"""Expressions for the mart's nested columns: panels, histories and delta checks.

A panel maps each parameter name to a result struct. Its size is bounded by the parameter catalogue, regardless of how
many measurements an order line has.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    from_json,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    to_json,
    transform_keys,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from assaymart.functions.numbers import PERCENT_TYPE, VALUE_TYPE, percent_change
from assaymart.settings import DELTA_SUFFIX

RESULT_FIELDS = ("value", "unit", "method", "analyzer", "ref_range", "flag")
PANEL_TYPE = (
    f"map<string, struct<value: {VALUE_TYPE}, unit: string, method: string, analyzer: string, "
    f"ref_range: array<{VALUE_TYPE}>, flag: string>>"
)
HISTORY_TYPE = f"array<struct<collected_at: timestamp_ntz, indices: {PANEL_TYPE}>>"
DELTAS_TYPE = f"map<string, {PERCENT_TYPE}>"
# Strings are serialized as binary, because JSON encoding would otherwise replace invalid UTF-8 bytes.
_PACKED_FIELDS = {
    "value": f"array<{VALUE_TYPE}>",
    **dict.fromkeys(("flag", "name", "unit", "method", "analyzer"), "array<binary>"),
    "ref_range": f"array<array<{VALUE_TYPE}>>",
}

# By default Spark omits null fields from JSON and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_result_record(fields: Iterable[str] = RESULT_FIELDS) -> Column:
    """Build the result struct for a measurement row. ``ref_range`` always has two elements; either may be null."""
    derived = {
        "method": col("method_name"),
        "analyzer": col("analyser_name"),
        "ref_range": array("ref_min", "ref_max"),
    }
    return struct(
        *(
            derived[field].alias(field) if field in derived else field
            for field in fields
        )
    )


def collect_panel(name: Column, record: Column) -> Column:
    """Aggregate rows into a panel sorted by parameter name. Names must be unique within each group."""
    return map_from_entries(sort_array(collect_list(struct(name, record))))


def get_panel_value(panel: Column, name: Column) -> Column:
    """Return a parameter's value, or null if it is not in the panel."""
    return try_element_at(panel, name)["value"]


def count_items(collection: Column) -> Column:
    """Return the size of a map or array, or 0 if it is null."""
    return greatest(size(collection), lit(0))


def null_if_empty(collection: Column) -> Column:
    """Replace an empty map or array with null."""
    return when(size(collection) > 0, collection)


def panel_size(panel: Column) -> Column:
    """Count a panel's entries. Only one struct field is read, so the scan can prune the others."""
    return size(map_values(panel)["flag"])


def count_null_fields(panel: Column) -> Column:
    """Count null fields across a panel's results, treating each reference range bound as a field."""

    def count_nulls(result: Column) -> Column:
        fields = [result[name] for name in RESULT_FIELDS if name != "ref_range"]
        bounds = [result["ref_range"][0], result["ref_range"][1]]
        return sum(field.isNull().cast("int") for field in fields + bounds)

    return aggregate(
        map_values(panel), lit(0), lambda acc, result: acc + count_nulls(result)
    )


def count_flags(panel: Column, flag: str | None = None) -> Column:
    """Count the panel entries with the given ``flag``, or with any flag if it is ``None``."""
    flags = map_values(panel)["flag"]
    return size(F.filter(flags, lambda x: x.isNotNull() if flag is None else x == flag))


def match_panel_keys(current: Column, previous: Column) -> Column:
    """Map each parameter that is non-null in both panels to its ``current`` and ``previous`` values."""
    pairs = transform_values(
        current,
        lambda key, result: struct(
            result["value"].alias("current"),
            get_panel_value(previous, key).alias("previous"),
        ),
    )
    return map_filter(
        pairs,
        lambda _, pair: pair["current"].isNotNull() & pair["previous"].isNotNull(),
    )


def delta_check(current: Column, previous: Column) -> Column:
    """Compute the percent change of each parameter with a value in both panels. A change from 0 is null."""
    pairs = match_panel_keys(current, previous)
    deltas = transform_values(
        pairs, lambda _, pair: percent_change(pair["current"], pair["previous"])
    )
    return transform_keys(deltas, lambda name, _: concat(name, lit(DELTA_SUFFIX)))


def shuffle_with_packed_panels(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with ``PANEL_TYPE`` columns serialized as JSON, one array per field, then deserialize them.

    Nested rows are mostly offsets and padding. JSON roughly halves their shuffle size, and the round trip is lossless.
    """
    panel_cols = [
        name for name, dtype in df.dtypes if dtype == PANEL_TYPE.replace(" ", "")
    ]
    schema = ", ".join(f"{field} {dtype}" for field, dtype in _PACKED_FIELDS.items())

    def pack_panel(col_name: str) -> Column:
        arrays = {
            "name": map_keys(col_name),
            **{field: map_values(col_name)[field] for field in RESULT_FIELDS},
        }
        return to_json(
            struct(
                *(
                    arrays[field].cast(dtype).alias(field)
                    for field, dtype in _PACKED_FIELDS.items()
                )
            )
        )

    def unpack_panel(col_name: str) -> Column:
        records = arrays_zip(*(f"{col_name}.{field}" for field in RESULT_FIELDS))
        return map_from_arrays(f"{col_name}.name", records).cast(PANEL_TYPE)

    transformed = transform(
        df.withColumns({name: pack_panel(name) for name in panel_cols})
    )
    parsed = transformed.withColumns(
        {name: from_json(name, schema, {"mode": "FAILFAST"}) for name in panel_cols}
    )
    return parsed.withColumns({name: unpack_panel(name) for name in panel_cols})


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Compute a non-null 64-bit hash of the columns, used to compare wide rows without shuffling them.

    The hash is sensitive to null positions and array order, but not to map entry order.
    """
    terms = (_build_hash_terms(f"`{field.name}`", field.dataType) for field in fields)
    return F.expr(f"xxhash64({', '.join(['0', *terms])})")


def contains_map_type(data_type: DataType) -> bool:
    """Return whether a type is a map or contains a nested map."""
    if isinstance(data_type, ArrayType):
        return contains_map_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map_type(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def _build_hash_terms(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL hash arguments that explicitly encode nulls and array boundaries, which Spark's hashes ignore."""
    key, item = f"_key{depth}", f"_item{depth}"
    if isinstance(data_type, StructType):
        content = ", ".join(
            _build_hash_terms(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        terms = _build_hash_terms(item, data_type.elementType, depth + 1)
        content = f"xxhash64(transform({expr}, {item} -> xxhash64({terms})))"
    elif isinstance(data_type, MapType):
        terms = _build_hash_terms(item, data_type.valueType, depth + 1)
        entries = (
            f"transform_values({expr}, ({key}, {item}) -> xxhash64({key}, {terms}))"
        )
        content = f"xxhash64(sort_array(map_values({entries})))"
    else:
        content = f"CAST({expr} AS {data_type.simpleString()})"
    return f"isnull({expr}), {content}"
