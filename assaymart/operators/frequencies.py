"""Approximate detection of a table's most frequent keys (heavy hitters)."""

from pyspark.sql import Column, DataFrame

_MAX_KEYS = 200
# With this many counters, the error of an estimated count is below 0.1 percent of the total row count.
_SKETCH_COUNTERS = 4_000


def heavy_keys(df: DataFrame, key: Column, share: float) -> DataFrame:
    """Return each ``key_value`` whose ``estimated_rows`` is at least ``share`` of ``total_rows``, ignoring null keys.

    Runs in a single pass with a fixed-size sketch and no shuffle by key. Only the 200 most frequent keys are returned,
    which covers every qualifying key when ``share`` is at least 0.5 percent.
    """
    return (
        _build_top_k_sketch(df, key)
        .selectExpr("inline(top) AS (key_value, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= total_rows * {share}D")
    )


def estimate_key_counts(df: DataFrame, key: Column) -> tuple[int, dict]:
    """Return the number of rows with a non-null key and the estimated counts of the top 200 keys, in a single pass."""
    ((top_counts, total_rows),) = _build_top_k_sketch(df, key).collect()
    return total_rows, dict(top_counts)


def _build_top_k_sketch(df: DataFrame, key: Column) -> DataFrame:
    keys = df.select(key.alias("key")).dropna()
    return keys.selectExpr(
        f"approx_top_k(key, {_MAX_KEYS}, {_SKETCH_COUNTERS}) AS top",
        "count(*) AS total_rows",
    )
