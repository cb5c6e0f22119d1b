"""Late landings, output folders of another measure, shortest number text and control characters in numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.functions.fields import parse_int
from contrail.plans import jobs
from contrail.plans.tables import flights
from contrail.schema import RAW_FLIGHTS_SCHEMA
from contrail.session import checkpoint_root
from contrail.sources.metrics import float_text
from contrail.streaming import live


def test_daily_stream_counts_a_timely_row_that_lands_weeks_late(spark, tmp_path):
    """The deliveries are made up: each row was stored in time, but the older one lands last."""
    names = RAW_FLIGHTS_SCHEMA.fieldNames()
    for folder, month, day, stored in [("a", "5", "19", "2004-05-20"), ("b", "4", "30", "2004-05-05")]:
        row = dict.fromkeys(names[:29], "NA") | {"Year": "2004", "Month": month, "DayofMonth": day, "UniqueCarrier": "AA", "ArrDelay": "1", "DepDelay": "2"}
        one = spark.createDataFrame([(*[row[n] for n in names[:29]], "2004.csv.bz2", stored)], ", ".join(f"{n} string" for n in names))
        one.withColumn("ingested_at", F.to_timestamp_ntz("ingested_at")).write.parquet(f"{tmp_path}/landing/{folder}")
        daily, late = live.run_daily_on_time_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", files_per_batch=1)
    assert sorted((str(r.flight_date), r.n_flights) for r in daily.collect()) == [("2004-04-30", 1), ("2004-05-19", 1)]
    assert late.count() == 0


def test_prefix_folders_belong_to_one_measure(spark, small_dir, tmp_path):
    table, root = flights(spark, small_dir), str(tmp_path / "out")
    first = jobs.run_progressive_job(spark, "cancel", table, root, years=[2003])
    with pytest.raises(ValueError, match="another measure"):
        jobs.run_progressive_job(spark, "taxi", table, root, years=[2003])
    assert jobs.run_progressive_job(spark, "cancel", table, root, years=[2003]) == first


def test_single_precision_text_has_no_spare_digits(spark):
    rng = np.random.default_rng(1)
    values = [336604765.0, 1e7, 12345678.0, 3e8, 1.5e-5, 0.84682935, 317868.0, -2.5e10, 0.0, *rng.integers(10**7, 10**9, 300).astype(float).tolist()]
    for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", float_text(F.col("v")).alias("t")).collect():
        assert np.float32(r.t) == np.float32(r.v)
        digits = lambda t: len(t.split("E")[0].replace(".", "").replace("-", "").strip("0"))
        assert digits(r.t) == digits(np.format_float_scientific(np.float32(r.v), unique=True).replace("e", "E"))
    assert [r.t for r in spark.createDataFrame([(336604765.0,), (3e8,), (1.5e-5,)], "v double").select(float_text(F.col("v")).alias("t")).collect()] == [
        "3.3660477E8", "3.0E8", "1.5E-5",
    ]


def test_delete_characters_are_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\x7f",), ("\x7f12",), (" 12 ",)], "t string").select(parse_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [None, None, 12]


def test_checkpoint_folder_does_not_nest(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)


def test_long_metric_folders_get_names_that_fit(spark, tmp_path):
    from contrail.plans import jobs

    long = "/".join(["results", *["run"] * 70])
    rows = [(f"{long}/a/part-0", 0, "K\t1.0"), (f"{long}/b/part-0", 0, "L\t2.0"), ("results/c/part-0", 0, "M\t3.0")]
    jobs.metric_sort_job(spark, spark.createDataFrame(rows, "path string, offset long, line string"), str(tmp_path / "sorted"))
    got = {r.folder[-2:]: r.value for r in spark.read.text(str(tmp_path / "sorted")).collect()}
    assert got == {"/a": "K\t1.0", "/b": "L\t2.0", "/c": "M\t3.0"}
