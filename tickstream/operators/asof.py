"""As-of join: the latest earlier record for each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(events: DataFrame, records: DataFrame, key: str, event_time: str, record_time: str,
                tie: str, name: str = "latest", period: str = "1 hour") -> DataFrame:
    """Adds to each event the latest record of its key at or before its time, as a struct.

    Of records with equal times the one with the highest ``tie`` counts.  Events
    without a key or an earlier record get NULL.

    A key's rows are split by ``period``, so even a key with a large share of all rows
    is spread over many tasks.  Each period also gets the last record from before it;
    to find that, only one row per key and period is looked at.
    """
    span = F.expr(f"unix_micros(timestamp_seconds(0) + interval {period})")

    def placed(frame: DataFrame, time: str, kind: int, **columns) -> DataFrame:
        at = F.unix_micros(time)
        return frame.select(F.col(key).alias("_key"), at.alias("_at"), F.lit(kind).alias("_kind"),
                            F.floor(at / span).alias("_period"),
                            *(column.alias(column_name) for column_name, column in columns.items()))

    known = placed(records.filter(F.col(key).isNotNull() & F.col(record_time).isNotNull()), record_time, 0,
                   _tie=F.col(tie), _record=F.struct(*records.columns))
    asked = placed(events.filter(F.col(key).isNotNull()), event_time, 1, _event=F.struct(*events.columns))

    in_order = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    last = known.groupBy("_key", "_period").agg(F.max_by(F.struct("_at", "_tie", "_record"),
                                                         F.struct("_at", "_tie")).alias("_last"))
    periods = asked.select("_key", "_period").distinct().join(last, ["_key", "_period"], "full")
    before = periods.withColumn("_last", F.last("_last", ignorenulls=True).over(in_order)) \
        .filter(F.col("_last").isNotNull()) \
        .select("_key", "_period", F.lit(0).alias("_kind"), "_last.*")

    rows = asked.unionByName(known, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_period").orderBy("_at", "_kind", "_tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_record", F.last("_record", ignorenulls=True).over(so_far)) \
        .filter("_kind = 1").select("_event.*", F.col("_record").alias(name))
    # Events without a key would all meet in one task; they need no search.
    alone = events.filter(F.col(key).isNull()).withColumn(name, F.lit(None).cast(found.schema[name].dataType))
    return found.unionByName(alone)
