"""How far rankings and trends of punctuality can be trusted.

``carrier_rank_certainty`` tells how often a carrier would be among the best or
worst if the flights had turned out a little differently, and
``on_time_change_points`` finds the dates on which a carrier's level really
moved. Both first reduce the flights to a table whose size is set by carriers
and dates; only that table is worked on in numpy, inside tasks.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import flight_date
from contrail.operators.ontime import counted_flights

#: Resamples are drawn in so many tasks.
TASKS = 8


def carrier_rank_certainty(flights: DataFrame, resamples: int = 8000, places: int = 3) -> DataFrame:
    """Each carrier's on-time probability, and how often resampling the flights puts it in the top and bottom three.

    Drawing as many flights as there are, with replacement, is the same as
    drawing how many fall on each carrier, on time and late, from a multinomial
    distribution. So the flights are counted once, and a resample costs one
    draw of a few dozen numbers. Seeds are fixed and carriers sorted, so the
    same flights always give the same result. Shares are within about 0.01 of
    those of endlessly many resamples.
    """
    cells = counted_flights(flights).withColumnRenamed("UniqueCarrier", "carrier").where("carrier IS NOT NULL").groupBy("carrier").agg(F.count(F.lit(1)).alias("n_flights"), F.sum("on_time").cast("long").alias("n_on_time"))
    each = resamples // TASKS

    def draw(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("carrier", key=lambda c: c.map(str.encode)).reset_index(drop=True)
        n, on_time = table["n_flights"].to_numpy(), table["n_on_time"].to_numpy()
        counts = np.concatenate([on_time, n - on_time])
        drawn = np.random.default_rng(int(table["_task"][0])).multinomial(n.sum(), counts / counts.sum(), each)
        hits, flown = drawn[:, : len(n)], drawn[:, : len(n)] + drawn[:, len(n) :]
        share = np.where(flown > 0, hits / np.maximum(flown, 1), np.nan)
        # NaN, a carrier not drawn, sorts last both ways; equal shares stay in the order of codes.
        top, bottom = (np.argsort(x, axis=1, kind="stable")[:, :places] for x in (-share, share))
        seen = lambda ranked: np.bincount(ranked[np.take_along_axis(flown, ranked, 1) > 0], minlength=len(n))
        return table.assign(top=seen(top), bottom=seen(bottom)).drop(columns="_task")

    schema = "carrier string, n_flights long, n_on_time long, top long, bottom long"
    tasks = cells.withColumn("_task", F.explode(F.sequence(F.lit(1), F.lit(TASKS))))
    totals = tasks.groupBy("_task").applyInPandas(draw, schema).groupBy("carrier", "n_flights", "n_on_time").agg(F.sum("top").alias("top"), F.sum("bottom").alias("bottom"))
    share = lambda c: (F.col(c) / (each * TASKS)).alias(f"in_{c}_{places}")
    return totals.select("carrier", "n_flights", (F.col("n_on_time") / F.col("n_flights")).alias("probability"), share("top"), share("bottom"))


def periods(values: np.ndarray, penalty: float) -> list[int]:
    """Where each period begins, so that squared distances from the periods' means plus a penalty for each are least.

    Worked out from the last value backwards, exactly. Of equally good ways the
    one with the fewest periods is taken, then the one whose periods begin
    earliest; totals that differ by rounding alone count as equal.
    """
    n = len(values)
    sums, squares = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0.0], np.cumsum(values**2)])
    best, count, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    near = 1e-12 * (1 + squares[-1])
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + best[ends]
        equal = ends[total <= total.min() + near]
        end = equal[np.argmin(count[equal])]
        best[start], count[start], following[start] = total[end - start - 1], count[end] + 1, end
    found, at = [], 0
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def on_time_change_points(flights: DataFrame) -> DataFrame:
    """The periods between the dates on which a carrier's daily on-time share moved to another level.

    A new period has to explain more than four times the variance of all days
    times the logarithm of their number, so a carrier without a shift has one
    period. A carrier has one row for each date, however many flights, and the
    calendar bounds what a task holds.
    """
    days = counted_flights(flights).withColumnRenamed("UniqueCarrier", "carrier").where("carrier IS NOT NULL").withColumn("day", flight_date()).where("day IS NOT NULL")
    shares = days.groupBy("carrier", "day").agg(F.avg("on_time").alias("share"))

    def cut(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("day")
        share, day = table["share"].to_numpy(), table["day"].to_numpy()
        penalty = 4 * share.var() * log(len(share))
        starts = periods(share, penalty) if np.ptp(share) > 0 else [0]
        ends = [*starts[1:], len(share)]
        return pd.DataFrame({
            "carrier": table["carrier"].iloc[0], "period": range(1, len(starts) + 1), "first_date": day[starts], "last_date": day[[e - 1 for e in ends]],
            "n_days": np.diff([*starts, len(share)]), "level": [share[a:b].mean() for a, b in zip(starts, ends, strict=True)],
        })

    return shares.groupBy("carrier").applyInPandas(cut, "carrier string, period long, first_date date, last_date date, n_days long, level double")
