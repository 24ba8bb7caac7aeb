"""What a stream's global event-time watermark costs: how much of the feed it
would call late, and which bots escape because of it.

A record is late when its event time is more than `lateness` seconds behind the
greatest event time of all records before it in log order (arrival time, then
partition, then offset). That is a running maximum over the whole log. The log is
decoded once into a narrow table and sorted into shares of even size, however many
records arrived at one moment; a running maximum inside each share and one over
the shares give the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import floor_to, valid_epoch
from ratewatch.model import SPEC, Rule
from ratewatch.operators.detect import detect_bots
from ratewatch.operators.events import decode_events
from ratewatch.sources.storage import durable, materialize, sent_if_small

LOG_ORDER = ("timestamp", "partition", "offset")


def late_event_audit(records: DataFrame, lateness: int = 1) -> DataFrame:
    """Per arrival hour (log timestamp truncated to the UTC hour) with valid
    records: hour, records (valid event time) and late."""
    narrow = materialize(
        decode_events(records, keep=LOG_ORDER)
        .where(valid_epoch("epochSeconds"))
        .select(*LOG_ORDER, F.col("epochSeconds").alias("e")),
        "log-times",
    )
    in_order = materialize(
        narrow.orderBy(*LOG_ORDER).withColumn("share", F.spark_partition_id()), "log-order"
    )
    # One row per share.
    shares = in_order.groupBy("share").agg(F.max("e").alias("greatest"))
    earlier = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select("share", F.max("greatest").over(earlier).alias("before_share"))
    in_share = Window.partitionBy("share").orderBy(*LOG_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    scanned = in_order.withColumn("before_row", F.max("e").over(in_share)).join(before, "share")
    late = F.col("e") < F.greatest("before_row", "before_share") - int(lateness)
    hour = floor_to(F.unix_seconds("timestamp"), 3600)
    return (
        scanned.groupBy(hour.alias("hour"))
        .agg(F.count("*").alias("records"), F.count_if(late).alias("late"))
        .select(F.timestamp_seconds("hour").alias("hour"), "records", "late")
    )


def missed_detections(deliveries: DataFrame, rule: Rule = SPEC) -> DataFrame:
    """Detections that a stream would miss if it got the requests delivery by
    delivery: window_start, window_end, ip, full_count, and stream_count, which
    leaves out requests whose window was closed before their delivery came.

    Before a delivery, the watermark is the greatest event time of all earlier
    deliveries minus the rule's lateness. Only requests behind it are copied into
    the windows they miss, counted per second first; all others cost nothing more
    than the detection itself.
    """
    valid = deliveries.where(valid_epoch("epochSeconds")).withColumnRenamed("epochSeconds", "e")
    # One row per delivery.
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        valid.groupBy("delivery")
        .agg(F.max("e").alias("greatest"))
        .select("delivery", (F.max("greatest").over(earlier) - rule.delay).alias("watermark"))
    )
    named = valid.where(F.col("ip").isNotNull())
    first = floor_to(F.col("e") - rule.window, rule.slide) + rule.slide
    last = floor_to(F.least("e", F.col("watermark") - rule.window), rule.slide)
    missed = (
        named.join(sent_if_small(durable(marks)), "delivery")
        .where(F.col("watermark").isNotNull() & (first <= last))
        .groupBy("ip", "e", "watermark")
        .agg(F.count("*").alias("n"))
        .select("ip", "n", F.explode(F.sequence(first, last, F.lit(rule.slide).cast("long"))).alias("s"))
        .groupBy("ip", F.timestamp_seconds("s").alias("window_start"))
        .agg(F.sum("n").alias("missed"))
    )
    return (
        detect_bots(named, rule, "e")
        .join(missed, ["ip", "window_start"])
        .withColumn("stream_count", F.col("count") - F.col("missed"))
        .where(F.col("stream_count") <= rule.threshold)
        .select("window_start", "window_end", "ip", F.col("count").alias("full_count"), "stream_count")
    )
