"""Boilerplate lines, found by how many pages of their site hold them.

For each host, the pages that contain a line are divided by the host's pages.
Copies of a page count as one, so the text of a much copied page stays.
Lines above a ratio are menus, footers and notices of the site and are
dropped; the same line on another site is judged there.

Counts are combined before the shuffle, and a line travels as a 128-bit
digest.  Above a ratio r, a host has at most (lines per page) / r such lines,
which bounds the list that a host's pages are compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import free_name
from obsflow.session import written

MAX_RATIO = 0.01
#: A line on fewer different pages than this is never boilerplate, however small the site.
MIN_PAGES = 5


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line).cast("binary")))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``host`` and ``digest`` of each boilerplate line, with its ``ratio``.

    Lines are compared without spaces at their ends.  A line counts once per
    page, blank lines never, and pages with the same lines are one page.
    """
    rows = pages.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("body"))
    # The empty digest counts the pages themselves in the same pass.
    lines = F.filter(F.split("body", "\n", -1), lambda x: F.trim(x) != "")
    digests = F.array_sort(F.array_distinct(F.transform(F.coalesce(lines, F.array()), _digest)))
    different = rows.select("host", digests.alias("digests")).distinct()
    counts = (
        different.select("host", F.explode(F.concat(F.array(F.lit(b"")), "digests")).alias("digest"))
        .groupBy("host", "digest").agg(F.count("*").alias("pages"))
    )
    counts = written(counts.where((F.col("pages") >= min_pages) | (F.length("digest") == 0)), "line-counts")
    totals = counts.where(F.length("digest") == 0).select("host", F.col("pages").alias("total"))
    return (
        counts.where(F.length("digest") > 0).join(totals, "host")
        .select("host", "digest", (F.col("pages") / F.col("total")).alias("ratio"))
        .where(F.col("ratio") > max_ratio)
    )


def drop_boilerplate(
    pages: DataFrame, host: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, count: str = "n_dropped"
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of the text, plus their number in ``count``.

    Every page stays, with an empty text if all its lines go.  A null text
    stays null.  Pages without a host are judged together as one site.  On a site
    of fewer than ``min_pages`` different pages every line stays, its menu too;
    with ``min_pages`` 1 the ratio alone decides.  An
    existing column of that name is replaced.
    """
    lines = boilerplate_lines(pages, host, text, max_ratio, min_pages)
    known = written(lines.groupBy("host").agg(F.collect_set("digest").alias("known")), "boilerplate")
    site, digests, rest = (free_name(pages, name) for name in ("site", "boilerplate", "rest"))
    known = known.toDF(site, digests)
    kept = F.filter(
        F.split(text, "\n", -1), lambda x: (F.trim(x) == "") | ~F.array_contains(digests, _digest(x))
    )
    joined = pages.drop(count).join(known, F.coalesce(F.col(host).cast("string"), F.lit("")) == F.col(site), "left")
    columns = [c for c in pages.columns if c.lower() != count.lower()]
    # One pass over the lines; texts of sites without boilerplate are not split.
    joined = joined.withColumn(rest, F.when(F.col(digests).isNotNull(), kept))
    cleaned = F.when(F.col(rest).isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))
    dropped = F.when(F.col(rest).isNull(), 0).otherwise(F.size(F.split(text, "\n", -1)) - F.size(rest))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(c) for c in columns], dropped.cast("long").alias(count))
