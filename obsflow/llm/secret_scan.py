"""Secrets in all versions of all files, scanned once per content.

Every version is addressed by the SHA-256 of its text, its blob.  A ledger
records which blobs were scanned with which version of each rule, and the
spans found.  A run scans only pairs of blob and rule version that the ledger
lacks, appends them, and joins all findings back to every path that holds the
blob.  All steps are Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import written


@dataclass(frozen=True)
class Rule:
    """``group`` is the part of a match that must have ``min_length`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", 1, r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of each match, from left to right.

    The text between matches tells where each one starts, so the work grows
    with the text and not with matches times text.
    """
    sizes = lambda x: F.transform(x, F.length)
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        sizes(F.split(text, rule.pattern, -1)).alias("gap"),
        sizes(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        sizes(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("part"),
    )
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        keep = x["part"] >= rule.min_length
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, step)["spans"]).otherwise(empty)


def unscanned(rows: DataFrame, blobs: DataFrame, known: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each blob that some rule has not scanned: ``blob``, ``body`` and ``kinds`` of those rules.

    One version stands for each blob.  A short list of new blobs is broadcast by
    its size, so that texts which are already scanned are not moved.
    """
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    seen = known.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
    unseen = F.array_except(current, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))
    wanted = (
        blobs.groupBy("blob").agg(F.min("key").alias("key")).join(seen, "blob", "left")
        .select("key", "blob", F.transform(unseen, lambda r: r["kind"]).alias("kinds")).where(F.size("kinds") > 0)
    )
    wanted = written(wanted, "unseen-blobs")
    same = rows["key"].eqNullSafe(wanted["key"]) & (rows["blob"] == wanted["blob"])
    return rows.join(wanted, same).select(rows["blob"], "body", "kinds")


def scan_history(versions: DataFrame, key: str, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings of all ``versions``, scanning only what the ledger lacks.

    ``ledger`` is a folder that this function appends to; it need not exist.
    Returns one row per version: ``key``, ``blob`` and ``findings``, an array
    of ``kind``, ``start`` and ``end`` in the order of start and of ``rules``.
    A null text is empty.  Copies of a text are scanned once.  Versions may
    share a key or have none.
    """
    spark = versions.sparkSession
    rows = versions.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.withColumn("blob", F.sha2("body", 256))
    blobs = written(rows.select("key", "blob"), "blobs")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)

    texts = unscanned(rows, blobs, known, rules)
    scans = [
        F.when(F.array_contains("kinds", r.kind), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("body"), r).alias("spans")
        ))
        for r in rules
    ]
    scanned = texts.select("blob", F.explode(F.array(*scans)).alias("scan")).where("scan is not null")
    scanned.select("blob", "scan.*").write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    is_current = reduce(Column.__or__, [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules])
    spans = spark.read.schema(LEDGER).parquet(ledger).where(is_current & (F.size("spans") > 0))
    found = spans.select("blob", "kind", F.explode("spans").alias("span")).distinct().groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("span.start", order[F.col("kind")].alias("rule"), "span.end", "kind"))).alias("found")
    )
    findings = F.transform(F.coalesce("found", F.array()), lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return blobs.join(written(found, "findings"), "blob", "left").select(F.col("key").alias(key), "blob", findings.alias("findings"))
