"""What a redelivered file changes against its last delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

#: A file's lines are summed up in so many parts; only parts that differ are compared line by line.
PARTS = 64


def delivery_differences(lines: DataFrame) -> DataFrame:
    """Flight lines that a file holds more or less often than the same file of the delivery before.

    A file is known by its name, a delivery by its folder; deliveries go by
    code point, and a file new to all of them is compared with an empty one.
    Blank lines and headers are no flights. The order of lines does not matter.

    Each file is first reduced to a few sums of line hashes. Parts with the
    same sums and numbers of lines in both deliveries are left alone, so a file
    delivered again unchanged costs one scan and no shuffle of its lines.
    """
    checkpoint_root(lines.sparkSession)
    flight = (F.col("line") != "") & (F.split_part("line", F.lit(","), F.lit(1)) != "Year")
    hashed = F.xxhash64("line")
    part = F.pmod(hashed, F.lit(PARTS)).cast("int")
    exact = lambda h: F.sum(F.when(flight, h.cast("decimal(20,0)")))
    sums = lines.groupBy("path", part.alias("part")).agg(
        F.count_if(flight).alias("n"), F.struct(exact(hashed), exact(F.xxhash64("line", F.lit(1)))).alias("sums")
    ).checkpoint()
    name, folder = F.regexp_extract("path", r"([^/]*)\z", 1), F.regexp_replace("path", r"/?[^/]*\z", "")
    order = Window.partitionBy("name").orderBy("folder", "path")
    files = sums.select("path").distinct().select("path", name.alias("name"), folder.alias("folder"))
    following = files.select("path", F.lead("path").over(order).alias("next_path")).checkpoint()
    # Every part counts for its own file and, as the earlier state, for the file that follows.
    sides = F.array(F.struct(F.col("path").alias("file"), F.lit(1).alias("now")), F.struct(F.col("next_path").alias("file"), F.lit(0).alias("now")))
    roles = following.select("path", F.inline(sides)).where("file IS NOT NULL")
    state = lambda now: F.max(F.when((F.col("now") == now) & (F.col("n") > 0), F.struct("n", "sums")))
    changed = sums.join(roles, "path").groupBy("file", "part").agg(state(1).alias("_now"), state(0).alias("_before")).where("NOT _now <=> _before")
    wanted = changed.select("file", "part").join(roles, "file").checkpoint()
    counted = lines.where(flight).withColumn("part", part).join(wanted, ["path", "part"]).groupBy(F.col("file").alias("path"), "line")
    both = counted.agg(F.count_if(F.col("now") == 0).alias("n_before"), F.count_if(F.col("now") == 1).alias("n_now"))
    return both.where("n_before != n_now")


DELIVERY_DIFFERENCES_SQL = """
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS name, regexp_replace(path, '/?[^/]*$', '') AS folder FROM flight_lines),
b AS (SELECT path, lag(path) OVER (PARTITION BY name ORDER BY folder, path) AS earlier FROM p),
c AS (SELECT path, line, count(*) AS n FROM flight_lines WHERE line <> '' AND split_part(line, ',', 1) <> 'Year' GROUP BY ALL),
x AS (SELECT b.path, c.line, 0 AS n_before, c.n AS n_now FROM b JOIN c ON c.path = b.path
      UNION ALL SELECT b.path, c.line, c.n, 0 FROM b JOIN c ON c.path = b.earlier)
SELECT path, line, CAST(sum(n_before) AS BIGINT) AS n_before, CAST(sum(n_now) AS BIGINT) AS n_now
FROM x GROUP BY ALL HAVING sum(n_before) <> sum(n_now)"""
