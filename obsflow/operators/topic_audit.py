"""Audits of archived topic messages: delivery, ordering and payload health."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import is_json, json_kind, object_keys
from ..functions.once import select_once
from ..functions.text import decode_bytes, fingerprint
from ..schema import DEMO_TOPIC, OBS_FIELDS
from ..session import written
from .observations import route_partition

# Charset of each topic's payloads; topics not listed are UTF-8.
TOPIC_CHARSETS = {DEMO_TOPIC: "ISO-8859-1"}

# Messages of an offset range of the running count, about.
BUCKET_MESSAGES = 1_000_000
# Tasks per core that sort the ranges.
RANGE_TASKS = 2
# A message this long after the first one of its partition and year is late.
LATE_SECONDS = 6 * 3600.0


def partition_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic partition, whatever their payload."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages")
    )


def partition_inventory(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range and arrival span."""
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    return out.withColumn("span_seconds", span.cast("double"))


def running_message_count(
    messages: DataFrame, keys: Sequence[str] = ("topic", "partition")
) -> DataFrame:
    """``n``, the 1-based rank of each message by offset within its partition.

    A partition can be far larger than one task, so all messages are sorted in
    ranges of about ``BUCKET_MESSAGES``, however unevenly the offsets lie.  The
    rank is the place in the range plus the partition's messages in earlier
    ranges.  Finding a message's range takes a binary search, and a task sorts
    several ranges one by one, so more ranges cost little.
    """
    keys = list(keys)
    base = messages.select(*keys, "offset")
    ranges = 1 + base.count() // BUCKET_MESSAGES
    # Numbers rise inside a range, and their upper bits are the range.  They
    # are written, so that both uses below see the same ranges.
    order = [*keys, "offset"]
    ranked = written(
        base.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .select(*order, F.monotonically_increasing_id().alias("_place"))
        .coalesce(RANGE_TASKS * messages.sparkSession.sparkContext.defaultParallelism), "ranked-offsets"
    ).withColumn("_range", F.shiftright("_place", 33))
    parts = ranked.groupBy(*keys, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Two or three rows for each range, and Spark knows their size once written.
    starts = written(parts.select(
        *keys, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start")
    ), "range-starts")
    return ranked.join(starts, [*keys, "_range"]).select(*keys, "offset", (F.col("_place") + F.col("_start")).alias("n"))


def resent_payloads(messages: DataFrame) -> DataFrame:
    """Per partition: payloads delivered more than once and their extra copies.

    Payloads are compared by a 128-bit fingerprint and their length
    (``functions.text.fingerprint``) rather than shipping whole payloads
    through the shuffle.
    """
    m = messages.where(F.col("value").isNotNull()).select("partition", *fingerprint("value"))
    copies = m.groupBy("partition", "_h1", "_h2", "_n").agg(F.count(F.lit(1)).alias("_c"))
    return (
        copies.where(F.col("_c") > 1)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("repeated_values"),
            F.sum(F.col("_c") - 1).cast("long").alias("extra_copies"),
        )
    )


def resend_delays(messages: DataFrame) -> DataFrame:
    """Per partition: how late re-sent copies of a payload arrived.

    For every payload delivered more than once (compared by fingerprint,
    as in ``resent_payloads``), the delay is the broker time of its last
    copy minus that of its first.  Per partition: the number of such
    payloads and the largest and mean delay in seconds.
    """
    m = messages.where(F.col("value").isNotNull()).select(
        "partition", *fingerprint("value"), F.unix_micros("timestamp").alias("_t")
    )
    per_value = m.groupBy("partition", "_h1", "_h2", "_n").agg(
        F.count(F.lit(1)).alias("_c"),
        ((F.max("_t") - F.min("_t")) / F.lit(1e6)).alias("_delay"),
    )
    return (
        per_value.where(F.col("_c") > 1)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("resent_values"),
            F.max("_delay").cast("double").alias("max_delay_seconds"),
            F.avg("_delay").alias("avg_delay_seconds"),
        )
    )


def late_arrivals(obs: DataFrame, late_seconds: float = LATE_SECONDS) -> DataFrame:
    """Per partition and year: messages that arrive long after the first one.

    ``obs`` holds ``partition``, ``timestamp`` and the parsed ``year`` text;
    rows without a year are left out, and re-sent copies count again.
    """
    keys = ["partition", "year"]
    # Written, so that the payloads are parsed once for both uses below.
    timed = written(obs.where(F.col("year").isNotNull()).select(*keys, F.unix_micros("timestamp").alias("_t")), "arrival-times")
    first = timed.groupBy(*keys).agg(F.min("_t").alias("_first"))
    lag = (F.col("_t") - F.col("_first")) / F.lit(1e6)
    late = F.when(lag > late_seconds, lag)
    return timed.join(first, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(late).alias("late_messages"),
        F.avg(late).alias("mean_late_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def routing_check(obs: DataFrame) -> DataFrame:
    """Messages outside the partition their year routes to, or unroutable.

    ``obs`` holds ``partition``, ``offset`` and the parsed ``year`` text.
    """
    expected = route_partition(F.col("year"))
    out = obs.select("partition", "offset", "year", expected.alias("expected_partition"))
    return out.where(
        F.col("expected_partition").isNull()
        | (F.col("expected_partition") != F.col("partition"))
    )


def payload_text(charsets: Mapping[str, str] = TOPIC_CHARSETS):
    """The value as text in its topic's charset."""
    expr = None
    for topic, cs in charsets.items():
        expr = (F.when if expr is None else expr.when)(
            F.col("topic") == topic, decode_bytes("value", cs)
        )
    utf8 = decode_bytes("value", "UTF-8")
    return utf8 if expr is None else expr.otherwise(utf8)


def malformed_messages(
    messages: DataFrame,
    fields: Sequence[str] = OBS_FIELDS,
    charsets: Mapping[str, str] = TOPIC_CHARSETS,
) -> DataFrame:
    """Messages whose payload gives no observation, with the reason.

    Reasons: ``null_value``; ``not_json`` (empty, invalid text in the
    topic's charset, or not JSON); ``not_object`` (valid JSON of another
    kind); ``no_fields`` (an object without any observation field).  Key and
    value bytes are kept for the quarantine table.
    """
    text = payload_text(charsets)
    staged = select_once(
        messages.select("topic", "partition", "offset", "key", "value", text.alias("_t")),
        ("topic", "partition", "offset", "key", "value", "_t"),
        {"_k": object_keys(F.col("_t"))},
    )
    names = F.array(*[F.lit(f) for f in fields])
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.octet_length("value") == 0, "not_json")
        .when(~is_json(F.col("_t")), "not_json")
        .when(F.col("_k").isNotNull(),
              F.when(~F.arrays_overlap(F.col("_k"), names), "no_fields"))
        .when(json_kind(F.col("_t")).isNull(), "not_json")
        .otherwise("not_object")
    )
    out = select_once(
        staged, ("topic", "partition", "offset", "key", "value"), {"reason": reason}
    )
    return out.select("topic", "partition", "offset", "reason", "key", "value").where(
        F.col("reason").isNotNull()
    )
