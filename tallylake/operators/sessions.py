"""Sessionization of events per key by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tallylake.functions.clock import seconds_between, time_bucket_index


def with_session_start(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the start time of each row's session. A gap of more than ``gap_seconds`` starts a new session.

    Rows in the same ``gap_seconds``-wide time bucket always share a session, so sessions are computed from one
    aggregate row per key and bucket. Even for a hot key, the number of buckets bounds the window's sort.
    """
    df = df.withColumn("_slot", time_bucket_index(time_col, gap_seconds))
    bucket_window = Window.partitionBy(*key_cols).orderBy("_slot")
    is_same_session = (
        seconds_between(lag("_last").over(bucket_window), "_first") <= gap_seconds
    )
    buckets_df = (
        df.groupBy(*key_cols, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn("_opens", when(is_same_session, None).otherwise(col("_first")))
        .select(
            *key_cols, "_slot", F.max("_opens").over(bucket_window).alias(output_col)
        )
    )
    return df.join(buckets_df, [*key_cols, "_slot"]).drop("_slot")
