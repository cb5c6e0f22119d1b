"""The three questions the flight analyses began with, answered in one table.

Which carriers are the most and the least punctual, at which airports taxiing
takes longest and shortest, and why most flights are cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.sqltext import CANCELLED_FLIGHTS, COUNTED_FLIGHTS, TAXI_LEGS
from contrail.operators.cancellations import cancellation_counts
from contrail.operators.ontime import carrier_on_time_probability
from contrail.operators.ranking import HIGHEST, extremes
from contrail.operators.taxi import airport_taxi_extremes
from contrail.schema import REASON_CODES


def goal_report(flights: DataFrame, k: int = 3, min_legs: int = 25) -> DataFrame:
    """One row per question, side and rank with its key, value and the number of flights or legs behind it."""

    def answers(ranked: DataFrame, question: str, key: str, value: str, n: str, side: Column | str = "side") -> DataFrame:
        return ranked.select(
            F.lit(question).alias("question"), side, "rank", F.col(key).alias("key"), F.col(value).cast("double").alias("value"), F.col(n).alias("n")
        )

    carriers = extremes(carrier_on_time_probability(flights), "carrier", "probability", k, extra=("n_flights",))
    reasons = cancellation_counts(flights).where(F.col("code").isin(list(REASON_CODES)))
    top = reasons.orderBy(F.col("n_flights").desc(), "code").limit(1).withColumn("rank", F.lit(1).cast("long"))
    return (
        answers(carriers, "on_time", "carrier", "probability", "n_flights")
        .unionByName(answers(airport_taxi_extremes(flights, k, min_legs), "taxi", "airport", "avg_minutes", "n_obs"))
        .unionByName(answers(top, "cancellation", "code", "n_flights", "n_flights", F.lit(HIGHEST).alias("side")))
    )


def goal_report_sql(first: int, last: int) -> str:
    """Reference SQL of the report over the yearly files ``first`` to ``last``."""
    return f"""
WITH {COUNTED_FLIGHTS}, {TAXI_LEGS}, {CANCELLED_FLIGHTS},
measured AS (
  SELECT 'on_time' AS question, UniqueCarrier AS key, avg(on_time) AS value, count(*) AS n FROM counted
  WHERE UniqueCarrier IS NOT NULL AND file_year BETWEEN {first} AND {last} GROUP BY ALL
  UNION ALL
  SELECT 'taxi', airport, sum(minutes) / count(*), count(*) FROM legs WHERE file_year BETWEEN {first} AND {last}
  GROUP BY ALL HAVING count(*) >= 25
  UNION ALL
  SELECT 'cancellation', code, count(*), count(*) FROM cancelled
  WHERE code IN ('A', 'B', 'C', 'D') AND file_year BETWEEN {first} AND {last} GROUP BY ALL)
SELECT question, side, rank, key, value, n FROM (
  SELECT *, 'highest' AS side, row_number() OVER (PARTITION BY question ORDER BY value DESC, key) AS rank FROM measured
  UNION ALL
  SELECT *, 'lowest', row_number() OVER (PARTITION BY question ORDER BY value, key) FROM measured WHERE question <> 'cancellation')
WHERE rank <= CASE question WHEN 'cancellation' THEN 1 ELSE 3 END"""
