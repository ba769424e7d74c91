"""Pairwise combinations of catalogue items, such as the analysers or parameters associated with a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size


def explode_item_pairs(df: DataFrame, items_col: str) -> DataFrame:
    """Explode the sorted array ``items_col`` into one row per pair of items, where ``a`` precedes ``b``.

    The array must not contain duplicates, so its length is bounded by the catalogue size rather than the data volume.
    """
    exploded = df.select("*", posexplode(items_col).alias("_index", "a"))
    later_items = F.slice(items_col, col("_index") + 2, size(items_col))
    return exploded.withColumn("b", explode(later_items)).drop(items_col, "_index")
