"""Point-in-time snapshots of the operational tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from assaymart.functions.times import timestamp_literal
from assaymart.operators.grouping import first_per_key
from assaymart.operators.joins import bitmap_anti_join


def rows_as_of(
    current_df: DataFrame, audit_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per id that existed at ``as_of``, with ``from_audit`` flagging versions from the audit table.

    Uses the current row if it was committed by ``as_of``, otherwise the latest audit row committed by then. Current
    rows are only filtered; the join uses just a bitmap of their ids.
    """
    is_visible = col("committed_at") <= timestamp_literal(as_of)
    visible_current_df = current_df.filter(is_visible)
    latest_audit_df = first_per_key(
        audit_df.filter(is_visible), ["id"], [desc("committed_at")]
    )
    audit_only_df = bitmap_anti_join(latest_audit_df, visible_current_df, "id")
    return visible_current_df.withColumn("from_audit", lit(False)).unionByName(
        audit_only_df.withColumn("from_audit", lit(True))
    )
