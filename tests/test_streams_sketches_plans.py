"""Streaming restarts, sketch error bounds and the physical plans of the main reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import approx, corrections, model, ontime, quality, taxi, words
from contrail.plans import tables
from contrail.schema import RAW_FLIGHTS_SCHEMA
from contrail.sources import lines
from contrail.streaming import live


def _flight_rows(spark, carrier_delays, ts="2004-05-01 00:00:00"):
    rows = []
    for carrier, arr, dep in carrier_delays:
        values = {f: "NA" for f in RAW_FLIGHTS_SCHEMA.fieldNames()[:29]}
        values.update(Year="2004", Month="4", DayofMonth="30", UniqueCarrier=carrier, ArrDelay=arr, DepDelay=dep)
        rows.append((*[values[f] for f in RAW_FLIGHTS_SCHEMA.fieldNames()[:29]], "2004.csv.bz2", ts))
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in RAW_FLIGHTS_SCHEMA.fieldNames()[:30]) + ", ingested_at string")
    return df.withColumn("ingested_at", F.to_timestamp_ntz("ingested_at"))


def test_stream_restart_counts_each_file_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _flight_rows(spark, [("AA", "1", "2"), ("AA", "40", "0")]).write.parquet(f"{landing}/a")
    first = live.run_flight_measure_stream(spark, "ontime", landing, root).collect()
    assert [(r.carrier, r.n_on_time, r.n_flights) for r in first] == [("AA", 1, 2)]
    # A restart with nothing new changes nothing; a new file is added on top.
    again = live.run_flight_measure_stream(spark, "ontime", landing, root).collect()
    assert [(r.carrier, r.n_on_time, r.n_flights) for r in again] == [("AA", 1, 2)]
    _flight_rows(spark, [("AA", "3", "3"), ("B6", "0", "0")]).write.parquet(f"{landing}/b")
    got = {r.carrier: (r.n_on_time, r.n_flights) for r in live.run_flight_measure_stream(spark, "ontime", landing, root).collect()}
    assert got == {"AA": (2, 3), "B6": (1, 1)}


def test_daily_stream_sets_late_rows_aside(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _flight_rows(spark, [("AA", "1", "2")], ts="2004-05-01 00:00:00").write.parquet(f"{landing}/a")
    _flight_rows(spark, [("AA", "50", "50")], ts="2004-05-08 00:00:00").write.parquet(f"{landing}/b")
    daily, late = live.run_daily_on_time_stream(spark, landing, root)
    assert [(str(r.flight_date), r.n_on_time, r.n_flights) for r in daily.collect()] == [("2004-04-30", 1, 1)]
    assert [(str(r.flight_date), r.n_late) for r in late.collect()] == [("2004-04-30", 1)]


def test_delay_quantiles_within_rank_error(spark, data_root):
    flights = tables.flights(spark, str(data_root / "sf0.01"))
    est = approx.carrier_delay_quantiles(flights).toPandas().set_index("carrier")
    values = (
        flights.where(F.col("Year") != "Year")
        .select("UniqueCarrier", F.expr("CASE WHEN trim(DepDelay) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(DepDelay) AS INT) END").alias("d"))
        .where(F.col("d").isNotNull() & F.col("UniqueCarrier").isNotNull())
        .toPandas()
    )
    for carrier, group in values.groupby("UniqueCarrier"):
        vals = group["d"].to_numpy()
        assert est.loc[carrier, "n"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est.loc[carrier, col]
            assert v in set(vals)
            assert (vals < v).mean() <= p + 0.01 and (vals > v).mean() <= 1 - p + 0.01


def test_distinct_tails_within_five_percent(spark, data_root):
    flights = tables.flights(spark, str(data_root / "sf0.01"))
    est = approx.distinct_tails_per_carrier(flights).toPandas().set_index("carrier")
    exact = (
        flights.where((F.col("Year") != "Year") & F.col("TailNum").isNotNull() & (F.col("TailNum") != "NA"))
        .where(F.col("UniqueCarrier").isNotNull())
        .groupBy("UniqueCarrier").agg(F.countDistinct("TailNum").alias("n"))
        .toPandas().set_index("UniqueCarrier")
    )
    for carrier, row in exact.iterrows():
        assert abs(est.loc[carrier, "est_tails"] - row["n"]) <= 0.05 * row["n"]


def test_top_words_equal_exact_heavy_hitters(spark, data_root):
    docs = tables.documents(spark, str(data_root / "sf0.01"))
    counts = words.word_count(docs).toPandas()
    total = counts["n"].sum()
    want = set(counts.loc[counts["n"] >= 0.005 * total, "word"])
    got = {r.word: r.est_n for r in words.top_words(docs).collect()}
    assert set(got) == want
    exact = dict(zip(counts["word"], counts["n"]))
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_on_time_plan_stays_in_the_jvm_and_pushes_filters(spark, small_dir):
    df = ontime.ontime_carrier_ranking(tables.flights(spark, small_dir))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan
    assert plan.count("HashAggregate") >= 2  # partial and final
    assert "ReadSchema: struct<Year:string,UniqueCarrier:string,ArrDelay:string,DepDelay:string>" in plan


def test_parsing_splits_each_line_once(spark, small_dir):
    raw = tables.flight_lines(spark, small_dir)
    for parsed in (lines.parse_flight_lines(raw), lines.quarantined_flight_lines(raw)):
        assert _plan(parsed).count("split(line") == 1


def _holds_rows_before_the_shuffle(df) -> bool:
    return "Aggregate" in _plan(df).split("Exchange", 1)[1]


def test_deduplication_holds_no_rows_before_the_shuffle(spark, small_dir):
    assert not _holds_rows_before_the_shuffle(quality.deduplicated_flights(tables.flights(spark, small_dir)))


def test_corrections_hold_no_rows_before_the_shuffle(spark, small_dir):
    assert not _holds_rows_before_the_shuffle(corrections.flight_corrections_upsert(tables.flights(spark, small_dir)))


def test_counting_copies_holds_no_rows_before_the_shuffle(spark, small_dir):
    assert not _holds_rows_before_the_shuffle(quality.duplicate_flight_rows(tables.flights(spark, small_dir)))


def test_taxi_plan_reads_flights_once(spark, small_dir):
    df = taxi.taxi_airport_ranking(tables.flights(spark, small_dir))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan


def test_on_time_model_beats_chance_on_held_out_rows(spark, data_root):
    from contrail.operators import model

    flights = tables.flights(spark, str(data_root / "sf0.01"))
    fitted, rows = model.fit_on_time_model(flights)
    quality = model.held_out_quality(model.score_flights(fitted, rows))
    assert quality["n_held_out"] > 0
    assert quality["accuracy"] >= quality["majority_rate"] - 0.01
    assert quality["auc"] > 0.5


def test_airport_median_within_rank_error(spark, data_root):
    flights = tables.flights(spark, str(data_root / "sf0.01"))
    est = taxi.airport_taxi_median(flights).toPandas().set_index("airport")
    legs = taxi.taxi_legs(flights).select("airport", "minutes").toPandas()
    for airport, group in legs.groupby("airport"):
        vals = group["minutes"].to_numpy()
        v = est.loc[airport, "median_minutes"]
        assert est.loc[airport, "n_obs"] == len(vals)
        assert v in set(vals)
        assert (vals < v).mean() <= 0.51 and (vals > v).mean() <= 0.51


def _java_float_text(value: float) -> str:
    """Single-precision text as Java prints it: shortest digits, plain or with an exponent."""
    import numpy as np

    f = np.float32(value)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    digits = np.format_float_scientific(f, unique=True, trim="-")  # e.g. '1.6777216e+07'
    mantissa, exp = digits.split("e")
    exp = int(exp)
    sign = "-" if mantissa.startswith("-") else ""
    mantissa = mantissa.lstrip("-")
    if 1e-3 <= abs(float(f)) < 1e7:
        plain = np.format_float_positional(abs(f), unique=True, trim="-")
        return sign + (plain if "." in plain else plain + ".0")
    if "." not in mantissa:
        mantissa += ".0"
    return f"{sign}{mantissa}E{exp}"


def test_metric_render_matches_single_precision_text(spark, data_root):
    from contrail.sources.metrics import parse_metric_lines, render_metric_lines

    lines = tables.metric_lines(spark, str(data_root / "sf0.01"))
    parsed = {(r.path, r.offset): (r.key, r.value) for r in parse_metric_lines(lines).collect()}
    rendered = {(r.path, r.offset): r.text for r in render_metric_lines(lines).collect()}
    assert rendered.keys() == parsed.keys()
    for k, (key, value) in parsed.items():
        assert rendered[k] == f"{key}\t{_java_float_text(value)}"
    assert _java_float_text(16777217) == "1.6777216E7"
    assert _java_float_text(317868) == "317868.0"
    assert _java_float_text(0.0001) == "1.0E-4"


def test_ranked_metric_by_name_matches_each_ranking(spark, small_dir):
    from contrail.plans import catalog

    both = catalog.ranked_metric_by_name(spark, small_dir)
    ontime_rows = {(r.rank, r.key, r.value) for r in both.where("measure = 'ontime'").collect()}
    want = {(r.rank, r.carrier, r.probability) for r in catalog.ontime_carrier_ranking(spark, small_dir).collect()}
    assert ontime_rows == want
    words_rows = {(r.rank, r.key, r.value) for r in both.where("measure = 'words'").collect()}
    want_words = {(r.rank, r.word, float(r.n)) for r in catalog.ranked_word_count(spark, small_dir).collect()}
    assert words_rows == want_words
    from contrail.plans.jobs import MEASURES

    assert {r.measure for r in both.select("measure").distinct().collect()} == set(MEASURES)
    dest = {(r.rank, r.key, r.value) for r in both.where("measure = 'dest_ontime'").collect()}
    ranked_dest = catalog.dest_on_time_probability(spark, small_dir).orderBy(F.desc("probability"), "dest").collect()
    assert dest == {(i + 1, r.dest, r.probability) for i, r in enumerate(ranked_dest)}


def test_model_accepts_missing_and_empty_codes(spark):
    from contrail.operators import model

    # Made-up flights, including a null and an empty carrier code.
    carriers = ["AA", "B6", None, "", "AA", "B6"] * 20
    rows = _flight_rows(spark, [(c, str((i * 7) % 40 - 10), str((i * 3) % 30 - 5)) for i, c in enumerate(carriers)])
    scored = model.on_time_likelihood(rows)
    assert scored.count() == len(carriers)
    assert scored.where("p_on_time < 0 OR p_on_time > 1").count() == 0


def test_line_ingest_stream_writes_each_line_once_across_restarts(spark, tmp_path):
    from contrail.plans.tables import LINES_SCHEMA

    fields = ["2001", "1", "2", "2", "900", "900", "1000", "1000", "AA", "1", "N1", "60", "60", "50", "0", "0",
              "JFK", "BOS", "187", "5", "10", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]
    good = ",".join(fields)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    first = [("d/2001.csv", 0, ",".join(live.RAW_FLIGHTS_SCHEMA.fieldNames()[:29])), ("d/2001.csv", 200, good),
             ("d/2001.csv", 400, good.replace(",0,0,JFK", ",x,0,JFK"))]
    spark.createDataFrame(first, LINES_SCHEMA).write.parquet(f"{landing}/a")
    assert live.run_line_ingest_stream(spark, landing, root).count() == 1
    assert live.run_line_ingest_stream(spark, landing, root).count() == 1
    spark.createDataFrame([("d/2002.csv", 0, good.replace("2001,", "2002,", 1))], LINES_SCHEMA).write.parquet(f"{landing}/b")
    table = live.run_line_ingest_stream(spark, landing, root)
    assert sorted((r.path, r.offset, r.Year) for r in table.collect()) == [("d/2001.csv", 200, 2001), ("d/2002.csv", 0, 2002)]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_word_stream_counts_each_document_once_across_restarts(spark, tmp_path):
    from contrail.plans.tables import DOCUMENTS_SCHEMA

    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame([(1, "a b a", "en", "s", 5)], DOCUMENTS_SCHEMA).write.parquet(f"{landing}/a")
    live.run_word_count_stream(spark, landing, root)
    spark.createDataFrame([(2, "b\tc", "en", "s", 3), (3, None, "en", "s", 0)], DOCUMENTS_SCHEMA).write.parquet(f"{landing}/b")
    got = {r.word: r.n for r in live.run_word_count_stream(spark, landing, root).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_year_range_on_partitioned_store_prunes_partitions(spark, small_dir, tmp_path):
    from contrail.plans import jobs

    jobs.write_year_partitioned(tables.flights(spark, small_dir), str(tmp_path / "store"))
    df = jobs.read_year_partitioned(spark, str(tmp_path / "store"), 1995, 2000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_year" in plan and "(file_year#" in plan
    assert {r.file_year for r in df.select("file_year").distinct().collect()} <= set(range(1995, 2001))


def test_daily_stream_counts_a_file_landing_a_day_out_of_order(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    # Made-up deliveries: the second file holds rows stored a day before the first file's rows.
    first = _flight_rows(spark, [("AA", "1", "1")], ts="2004-05-02 00:00:00")
    first = first.withColumn("DayofMonth", F.lit("25"))
    first.write.parquet(f"{landing}/a")
    second = _flight_rows(spark, [("AA", "40", "1")], ts="2004-05-01 00:00:00")
    second.write.parquet(f"{landing}/b")
    daily, late = live.run_daily_on_time_stream(spark, landing, root)
    got = sorted((str(r.flight_date), r.n_on_time, r.n_flights) for r in daily.collect())
    assert got == [("2004-04-25", 1, 1), ("2004-04-30", 0, 1)]
    assert late.count() == 0


def test_one_scan_measures_equal_the_separate_rankings(spark, data_root):
    from contrail.operators.measures import flight_measures
    from contrail.plans import jobs

    flights = tables.flights(spark, str(data_root / "sf0.01"))
    names = [n for n, spec in jobs.MEASURES.items() if spec[3] == "flights"]
    together = flight_measures(flights, names)
    plan = together._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    got = {}
    for r in together.collect():
        got.setdefault(r.measure, []).append((r.rank, r.key, r.value))
    for name in names:
        want = sorted((r.rank, r.key, float(r.value)) for r in jobs.ranked_measure(flights, name).collect())
        have = sorted(got[name])
        assert [(a, b) for a, b, _ in have] == [(a, b) for a, b, _ in want], name
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for (_, _, x), (_, _, y) in zip(have, want)), name


def test_model_rows_are_typed_once(spark, small_dir):
    flights = tables.flights(spark, small_dir)
    _, rows = model.fit_on_time_model(flights)
    assert not set(rows.inputFiles()) & set(flights.inputFiles())
