"""The clustered flight table: nothing lost, and filters on any of its three columns skip files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.plans import clustering, tables


@pytest.fixture(scope="module")
def stored_files(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("clustered") / "flights")
    clustering.write_clustered(tables.flights(spark, small_dir), path, 64)
    return path


@pytest.mark.parametrize("column", ["flight_date", "Origin", "Dest"])
def test_a_filter_on_one_column_skips_most_files(spark, stored_files, column):
    values = [r[0] for r in spark.read.parquet(stored_files).where(F.col(column).isNotNull()).select(column).distinct().collect()]
    spans = []
    for file in Path(stored_files).glob("*.parquet"):
        table = pq.read_table(file, columns=[column])[column].drop_null()
        spans.append((min(table.to_pylist(), default=None), max(table.to_pylist(), default=None)))
    read = [sum(low is not None and low <= v <= high for low, high in spans) / len(spans) for v in values]
    assert len(spans) > 40 and sum(read) / len(read) < 0.4


def test_neighbours_on_the_curve_differ_in_one_bit(spark):
    size = 2**clustering.BITS
    cells = spark.range(size**2).selectExpr(f"int(id div {size}) AS a", f"int(id % {size}) AS b")
    placed = cells.select("a", "b", clustering.curve_position([F.col("a"), F.col("b")]).alias("p")).orderBy("p").collect()
    assert [r.p for r in placed] == list(range(size**2))
    assert all((x.a ^ y.a).bit_count() + (x.b ^ y.b).bit_count() == 1 for x, y in zip(placed, placed[1:], strict=False))


def test_codes_keep_their_order(spark):
    codes = ["", "A", "AB", "ABCD", "B", "ZZZ", "é"]
    rows = spark.createDataFrame([(c,) for c in reversed(codes)], "code string")
    assert [r.code for r in rows.orderBy(clustering.code_order("code")).collect()] == codes


def test_an_empty_table_and_rows_without_date_or_codes(spark, small_dir, tmp_path):
    flights = tables.flights(spark, small_dir)
    clustering.write_clustered(flights.limit(0), str(tmp_path / "none"), 4)
    assert clustering.read_clustered(spark, str(tmp_path / "none")).count() == 0
    blank = flights.where("Year != 'Year'").limit(5).withColumns({c: F.lit(None).cast("string") for c in ("Month", "Origin", "Dest")})
    clustering.write_clustered(blank, str(tmp_path / "blank"), 4)
    assert spark.read.parquet(str(tmp_path / "blank")).count() == 5
