"""Months at which a station's pressure level shifts for good."""

from __future__ import annotations

from fractions import Fraction
from heapq import heappush, heappushpop
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.numbers import DECIMAL_NUMERAL
from ..schema import LENIENT_FLOOR
from .neighbours import EXACT, middle_values

MIN_MONTHS = 12
RUN_COST = 10


def _distances(values: list[int]) -> list[int]:
    """For each beginning of ``values``, the sum of its distances from its median."""
    low, high, out = [], [], []
    below = above = 0
    for n, value in enumerate(values):
        # The lower half is kept negated, largest first; it has the odd value.
        if n % 2:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            below, above = below + value - moved, above + moved
        else:
            moved = heappushpop(high, value)
            heappush(low, -moved)
            below, above = below + moved, above + value - moved
        out.append(above - below - (low[0] if n % 2 == 0 else 0))
    return out


def cut_series(values: list[Fraction], min_length: int = MIN_MONTHS, run_cost: int = RUN_COST) -> list[int]:
    """Lengths of the runs that cost least: ``run_cost`` each, plus the distances from their medians.

    Runs have at least ``min_length`` values; a shorter series is one run.  Of
    equal cuts, the one with fewest runs is taken, then the one whose first run
    is shortest, then the second, and so on.
    """
    n = len(values)
    if n < 2 * min_length:
        return [n] if n else []
    # In units that make all values whole, which add much faster than fractions and stay exact.
    unit = lcm(*(value.denominator for value in values))
    values, run_cost = [int(value * unit) for value in values], run_cost * unit
    # The best cut of the values from each place on: cost, runs, length of the first.
    best = {n: (0, 0, 0)}
    # Where the first run may end, farthest first, and the ends that are beaten from a place on.
    ends, beaten = [n], {}
    for start in range(n - min_length, -1, -1):
        if start + min_length in best and start + min_length < n:
            ends.append(start + min_length)
        ends = [end for end in ends if end not in beaten.get(start, ())]
        costs = _distances(values[start : ends[0]])
        totals = [costs[end - start - 1] + best[end][0] for end in ends]
        best[start] = min((run_cost + total, 1 + best[end][1], end - start) for end, total in zip(ends, totals))
        # A run across this place costs at least its two parts, so a cut here is cheaper than going on to these ends.
        beaten[start - min_length] = {end for end, total in zip(ends, totals) if total > best[start][0]}
    lengths, at = [], 0
    while at < n:
        lengths.append(best[at][2])
        at += lengths[-1]
    return lengths


def sensor_breaks(raw: DataFrame) -> DataFrame:
    """Runs of months in which a station's median pressure keeps its level.

    The medians are worked out by Spark; a station's series, one value per
    calendar month, is then cut in one piece.
    """
    text = F.trim("press_station_mb")
    pressure = F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast(EXACT))
    rows = raw.where((F.col("station_id") != "") & try_date("obs_day").isNotNull()).select(
        "station_id", F.substring("obs_day", 1, 7).alias("month"), pressure.alias("stp")
    ).where(F.col("stp") > LENIENT_FLOOR)
    months = middle_values(rows, ["station_id", "month"], "stp").select("station_id", "month", *[F.col(c).cast("string").alias(c) for c in ("low", "high")])

    runs = "array<struct<first_month: string, last_month: string, months: bigint, level: double, shift: double>>"

    @F.udf(returnType=runs)
    def cut(series):
        values = [(Fraction(month.low) + Fraction(month.high)) / 2 for month in series]
        out, at, before = [], 0, None
        for length in cut_series(values):
            run = sorted(values[at : at + length])
            level = (run[(length - 1) // 2] + run[length // 2]) / 2
            shift = None if before is None else float(level - before)
            out.append((series[at].month, series[at + length - 1].month, length, float(level), shift))
            at, before = at + length, level
        return out

    series = months.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("month", "low", "high"))).alias("series"))
    return series.select("station_id", F.inline(cut("series")))
