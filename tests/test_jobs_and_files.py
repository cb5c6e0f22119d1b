"""Jobs over real files: hand-built yearly flight files, metric lines and text, written and read back."""

from __future__ import annotations

import bz2
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail.operators import cancellations, ontime, taxi, words
from contrail.operators.corrections import current_records
from contrail.operators.metrics import metric_file_sort
from contrail.plans import jobs
from contrail.schema import FLIGHT_FIELDS
from contrail.sources.flights import read_flight_files, read_flight_years, stored_years
from contrail.sources.sinks import write_ranked_tsv

# Edge-case flights: (Year, carrier, ArrDelay, DepDelay, Origin, Dest, TaxiIn, TaxiOut, Cancelled, Code).
# None marks an empty field. The rows are made up for the test.
EDGE_FLIGHTS = [
    ("1987", "AA", "15", "15", "JFK", "LAX", "NA", "NA", "0", "NA"),
    ("1987", "AA", "16", "0", "LAX", "JFK", "NA", "NA", "0", "NA"),
    ("1987", "ML (1)", "-5", "-2", "MDW", "JFK", "NA", "NA", "0", "NA"),
    ("1987", "AA", "NA", "NA", "JFK", "LAX", "NA", "NA", "1", "NA"),
    ("1987", "AA", "NA", "NA", "LAX", "JFK", "NA", "NA", "1", "NA"),
    ("1995", "AA", "0", "16", "JFK", "LAX", "4", "20", "0", "NA"),
    ("1995", "HA", "14", "14", "HNL", "HNL", "2", "6", "0", "NA"),
    ("1995", "HA", "NA", "3", "HNL", "LAX", "NA", "11", "0", "NA"),
    ("1995", "ZZ", "NA", "NA", "SKA", "RCA", "0", "0", "1", "NA"),
    ("2008", "B6", "40", "35", "JFK", "BOS", "7", "30", "0", None),
    ("2008", "B6", "5", "0", "BOS", "JFK", "10", "12", "0", None),
    ("2008", "AA", "10", "20", "LAX", "JFK", "NA", "NA", "0", None),
    ("2008", "B6", "NA", "NA", "JFK", "BOS", "NA", "NA", "1", "A"),
    ("2008", "AA", "NA", "NA", "LAX", "JFK", "NA", "NA", "1", "A"),
    ("2008", "AA", "NA", "NA", "JFK", "LAX", "NA", "NA", "1", "B"),
    ("2008", "HA", "NA", "NA", "HNL", "LAX", "NA", "NA", "NA", "C"),
    ("2008", "HA", "NA", "NA", "LAX", "HNL", "NA", "NA", "1", None),
]
POSITIONS = {"Year": 0, "UniqueCarrier": 1, "ArrDelay": 2, "DepDelay": 3, "Origin": 4, "Dest": 5,
             "TaxiIn": 6, "TaxiOut": 7, "Cancelled": 8, "CancellationCode": 9}


def _line(row) -> str:
    fields = []
    for f in FLIGHT_FIELDS:
        v = row[POSITIONS[f]] if f in POSITIONS else "NA"
        fields.append("" if v is None else v)
    return ",".join(fields)


def _write_years(folder, compress: bool) -> None:
    header = ",".join(FLIGHT_FIELDS)
    for year, with_header in (("1987", True), ("1995", False), ("2008", True)):
        body = [_line(r) for r in EDGE_FLIGHTS if r[0] == year]
        text = "\n".join(([header] if with_header else []) + body) + "\n"
        name = f"{year}.csv.bz2" if compress else f"{year}.csv"
        path = os.path.join(folder, name)
        if compress:
            with bz2.open(path, "wt") as fh:
                fh.write(text)
        else:
            with open(path, "w") as fh:
                fh.write(text)


@pytest.fixture(params=[False, True], ids=["plain", "bzip2"])
def edge_dir(tmp_path, request):
    _write_years(str(tmp_path), request.param)
    return str(tmp_path)


def _as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_on_time_probability_from_files(spark, edge_dir):
    flights = read_flight_files(spark, edge_dir)
    got = _as_dict(ontime.carrier_on_time_probability(flights), "carrier", "n_on_time", "n_flights")
    assert got == {"HA": (1, 1), "ML (1)": (1, 1), "B6": (1, 2), "AA": (1, 4)}
    ranked = [r.carrier for r in ontime.ontime_carrier_ranking(flights).orderBy("rank").collect()]
    assert ranked == ["HA", "ML (1)", "B6", "AA"]


def test_rule_variants_separate_the_definitions(spark, edge_dir):
    got = _as_dict(ontime.on_time_rule_variants(read_flight_files(spark, edge_dir)), "carrier",
                   "p_inclusive", "p_strict", "p_arrival_only")
    assert got["AA"] == (0.25, 0.0, 0.5)


def test_taxi_means_pool_both_directions(spark, edge_dir):
    got = _as_dict(taxi.airport_taxi_average(read_flight_files(spark, edge_dir)), "airport", "total_minutes", "n_obs")
    assert got == {"JFK": (60.0, 3), "BOS": (19.0, 2), "HNL": (19.0, 3), "LAX": (4.0, 1), "RCA": (0.0, 1), "SKA": (0.0, 1)}


def test_cancellation_codes_kept_verbatim(spark, edge_dir):
    got = _as_dict(cancellations.cancellation_counts(read_flight_files(spark, edge_dir)), "code", "n_flights")
    assert got == {"NA": (3,), "A": (2,), "": (1,), "B": (1,), "C": (1,)}


def test_year_range_reads_only_chosen_files(spark, edge_dir):
    flights = read_flight_years(spark, edge_dir, 1990, 2000)
    assert {r.source_file.split(".")[0] for r in flights.select("source_file").distinct().collect()} == {"1995"}


def test_year_is_the_number_before_the_suffix(spark, tmp_path):
    for name in ("flights-1996.csv", "1997.csv", "11996.csv", "1995.csv", "1996-late.csv"):
        (tmp_path / name).write_text(",".join([name, "1"]) + "\n")
    found = lambda first, last: {r[0] for r in read_flight_years(spark, str(tmp_path), first, last).select("Year").collect()}
    assert found(1996, 1997) == {"flights-1996.csv", "1997.csv"}
    assert found(2001, 2003) == found(1997, 1996) == set()
    stored = read_flight_files(spark, str(tmp_path))
    assert {r.Year for r in stored_years(stored, 1996, 1997).collect()} == {"flights-1996.csv", "1997.csv"}
    assert stored_years(stored, 2001, 2003).isEmpty()


def test_ranked_job_writes_sorted_lines_and_refuses_overwrite(spark, edge_dir, tmp_path):
    out = str(tmp_path / "ranked")
    report = jobs.run_ranked_job(spark, "ontime", edge_dir, out)
    assert report["quarantined_rows"] == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    assert [ln.split("\t")[0] for ln in lines] == ["HA", "ML (1)", "B6", "AA"]
    with pytest.raises(AnalysisException):
        jobs.run_ranked_job(spark, "ontime", edge_dir, out)


def test_words_split_on_five_separators_only(spark):
    docs = spark.createDataFrame(
        [("the cat  the\tdog",), ("",), (" The cat.\fdog ",), ("a\u000bb c d",), (None,)], "text string"
    )
    got = {r.word: r.n for r in words.word_count(docs).collect()}
    assert got == {"the": 2, "dog": 2, "cat": 1, "The": 1, "cat.": 1, "a\u000bb": 1, "c d": 1}


def test_document_lines_handle_all_terminators(spark):
    docs = spark.createDataFrame(
        [(1, "a\r\nb\rc\nd"), (2, "x\n"), (3, ""), (4, None), (5, "\n\nz")], "doc_id long, text string"
    )
    got = sorted((r.doc_id, r.line_no, r.line) for r in words.document_lines(docs).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "d"), (2, 1, "x"), (3, 1, ""),
                   (5, 1, ""), (5, 2, ""), (5, 3, "z")]


def test_metric_lines_sort_and_render_single_precision(spark, tmp_path):
    raw = ["CYS\t1.3333334", "A\t317868", "\t5", "ML (1)\t0.84682935", "BFF\t1.3333334", "SKA\t0.0",
           "BIG\t16777217", "NEG\t-2", "bad line", "X\tNaN", "Y\t 7\textra"]
    lines = spark.createDataFrame([("run/m/part-0", i, v) for i, v in enumerate(raw)], "path string, offset long, line string")
    ranked = metric_file_sort(lines)
    out = str(tmp_path / "sorted")
    write_ranked_tsv(ranked, out, "key", "value", legacy_float=True)
    assert [r.value for r in spark.read.text(out).collect()] == [
        "BIG\t1.6777216E7", "A\t317868.0", "Y\t7.0", "\t5.0", "BFF\t1.3333334", "CYS\t1.3333334",
        "ML (1)\t0.84682935", "SKA\t0.0", "NEG\t-2.0",
    ]


def test_sequential_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from contrail.operators.ranking import sequential_rank

    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), (F.col("id") * 7919 % 1000).alias("v"))
    df = df.repartition(13)
    got = sequential_rank(df, [F.col("v").desc()], partition_by=["g"]).select("g", "v", "rank")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.withColumn("rank", F.row_number().over(w).cast("long"))
    # Ties in v may take their ranks in any order; compare the multiset of (g, v, rank) per tie block.
    assert sorted((r.g, r.v, r.rank) for r in got.collect()) == sorted((r.g, r.v, r.rank) for r in want.collect())
    ranks = got.groupBy("g").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    assert all(r.lo == 1 and r.hi == r.n for r in ranks.collect())


def test_partitioned_store_rerun_replaces_years(spark, edge_dir, tmp_path):
    flights = read_flight_files(spark, edge_dir)
    path = str(tmp_path / "store")
    jobs.write_year_partitioned(flights, path)
    first = jobs.read_year_partitioned(spark, path).count()
    jobs.write_year_partitioned(flights.where(F.col("source_file").startswith("1995")), path)
    assert jobs.read_year_partitioned(spark, path).count() == first
    assert jobs.read_year_partitioned(spark, path, 1995, 1995).count() == 4


def test_a_corrected_year_leaves_the_quarantine(spark, tmp_path):
    def delivered(**delays: str):
        schema = ", ".join(f"{f} string" for f in FLIGHT_FIELDS) + ", source_file string, ingested_at string"
        rows = [(*("1" if f != "ArrDelay" else delay for f in FLIGHT_FIELDS), f"{year[1:]}.csv.bz2", "2009-01-01 00:00:00") for year, delay in delays.items()]
        return spark.createDataFrame(rows, schema).withColumn("ingested_at", F.to_timestamp_ntz("ingested_at"))

    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    jobs.write_year_partitioned(delivered(y1995="x", y1996="x"), table, quarantine)
    assert sorted(r.file_year for r in jobs.read_quarantined(spark, quarantine).collect()) == [1995, 1996]
    jobs.write_year_partitioned(delivered(y1995="5"), table, quarantine)
    assert [r.file_year for r in jobs.read_quarantined(spark, quarantine).collect()] == [1996]
    assert jobs.read_year_partitioned(spark, table).count() == 1


def test_a_corrected_folder_of_lines_leaves_the_quarantine(spark, tmp_path):
    good = _line(("1999", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", "NA"))
    for line, left in ((good + ",", 1), (good, 0)):
        lines = spark.createDataFrame([("drop/f.csv", 0, line)], "path string, offset long, line string")
        jobs.ingest_lines(lines, str(tmp_path / "table"), str(tmp_path / "quarantine"))
        assert jobs.read_quarantined(spark, str(tmp_path / "quarantine")).count() == left


def test_corrections_keep_latest_and_rerun_is_noop(spark, tmp_path):
    from contrail.operators.records import typed_flights

    base = ["2003", "1", "2", "4", "900", "855", "1100", "1050", "KV", "17", "N1", "120", "115", "100",
            "10", "5", "AAA", "BBB", "500", "5", "10", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]
    corrected = list(base)
    corrected[14] = "25"
    rows = [(*base, "2003.csv.bz2", "2003-01-03 00:00:00"), (*corrected, "2003.csv.bz2", "2003-03-01 00:00:00"),
            (*corrected, "2003.csv.bz2", "2003-03-01 00:00:00")]
    schema = ", ".join(f"{f} string" for f in FLIGHT_FIELDS) + ", source_file string, ingested_at string"
    raw = spark.createDataFrame(rows, schema).withColumn("ingested_at", F.to_timestamp_ntz("ingested_at"))
    typed = typed_flights(raw)
    got = current_records(typed).collect()
    assert len(got) == 1 and got[0].ArrDelay == 25
    root = str(tmp_path / "current")
    v0 = jobs.upsert_corrections(spark, typed, root)
    v1 = jobs.upsert_corrections(spark, typed, root)
    a = sorted(map(str, spark.read.parquet(v0).collect()))
    b = sorted(map(str, spark.read.parquet(v1).collect()))
    assert a == b


def test_repeated_metric_line_spreads_and_ranks_without_gaps(spark):
    # One line repeated many times (made-up values) plus a few others in the same folder.
    rows = [("r/m/part-0", i, "HOT\t1.5") for i in range(3000)] + [("r/m/part-1", i, f"K{i}\t{i}") for i in range(5)]
    lines = spark.createDataFrame(rows, "path string, offset long, line string").repartition(7)
    ranked = metric_file_sort(lines)
    got = ranked.select("rank").collect()
    assert sorted(r.rank for r in got) == list(range(1, 3006))
    top = [r.key for r in ranked.where("rank <= 5").orderBy("rank").collect()]
    assert top == ["K4", "K3", "K2", "HOT", "HOT"]


def test_progressive_job_writes_one_ranked_folder_per_prefix(spark, edge_dir, tmp_path):
    from contrail.operators.progressive import ontime_progressive_years

    flights = read_flight_files(spark, edge_dir)
    root = str(tmp_path / "prefixes")
    timings = jobs.run_progressive_job(spark, "ontime", flights, root)
    assert [t["through_year"] for t in timings] == [1987, 1995, 2008]
    assert all(t["seconds"] >= 0 for t in timings)
    single_pass = ontime_progressive_years(flights)
    for t in timings:
        y = t["through_year"]
        lines = [r.value for r in spark.read.text(f"{root}/through_year={y}").collect()]
        want = [f"{r.carrier}\t{r.probability}" for r in single_pass.where(F.col("through_year") == y).orderBy("rank").collect()]
        assert lines == want
    assert spark.read.json(f"{root}/_timing-*").count() == 3


def test_ranked_job_quarantines_malformed_used_fields(spark, tmp_path):
    # Made-up yearly file: one good flight, one with a malformed arrival delay, one short line.
    good = _line(("2001", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", None))
    bad = _line(("2001", "AA", "1.5", "4", "JFK", "LAX", "5", "6", "0", None))
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "2001.csv").write_text("\n".join([good, bad, "2001,1,2"]) + "\n")
    report = jobs.run_ranked_job(spark, "ontime", str(folder), str(tmp_path / "out"), quarantine_path=str(tmp_path / "q"))
    assert report["quarantined_rows"] == 2
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert reasons == ["ArrDelay", "ArrDelay"]
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["AA\t1.0"]


def test_metric_sort_job_writes_a_folder_per_input_folder(spark, tmp_path):
    rows = [("runs/a/part-0", 0, "x\t2"), ("runs/a/part-0", 4, "y\t3"), ("runs/b/part-1", 0, "z\t1E1"),
            ("runs/b/part-1", 6, "broken")]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    report = jobs.metric_sort_job(spark, lines, str(tmp_path / "sorted"), str(tmp_path / "bad"))
    assert report == {"invalid_lines": 1}
    a = [r.value for r in spark.read.text(str(tmp_path / "sorted" / "folder=runs%2Fa")).collect()]
    b = [r.value for r in spark.read.text(str(tmp_path / "sorted" / "folder=runs%2Fb")).collect()]
    assert a == ["y\t3.0", "x\t2.0"] and b == ["z\t10.0"]


def test_deduplicate_reports_removed_copies(spark, edge_dir, tmp_path):
    flights = read_flight_files(spark, edge_dir)
    doubled = flights.unionByName(flights.where(F.col("UniqueCarrier") == "HA"))
    report = jobs.deduplicate_to(doubled, str(tmp_path / "dedup"))
    assert report == {"rows_in": 21, "rows_out": 17, "copies_removed": 4}


def test_line_ingest_splits_kept_skipped_and_quarantined(spark, tmp_path):
    header = ",".join(FLIGHT_FIELDS)
    good = _line(("1999", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", "NA"))
    rows = [("f.csv", 0, header), ("f.csv", 10, good), ("f.csv", 20, ""), ("f.csv", 30, good + ","),
            ("f.csv", 40, good.replace(",3,4,", ",x,4,"))]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    counts = jobs.ingest_lines(lines, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert counts == {"kept": 1, "skipped": 2, "quarantined": 2}
    q = sorted((r.offset, r.reason) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert q == [(30, "field_count=30"), (40, "ArrDelay")]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 1


def test_command_line_runs_rank_and_store(spark, edge_dir, tmp_path):
    from contrail.__main__ import main

    report = main(["rank", "cancel", edge_dir, str(tmp_path / "cancel")])
    assert report["quarantined_rows"] == 0
    lines = [r.value for r in spark.read.text(str(tmp_path / "cancel")).collect()]
    assert lines == ["NA\t3", "A\t2", "\t1", "B\t1", "C\t1"]
    main(["store", edge_dir, str(tmp_path / "store")])
    assert jobs.read_year_partitioned(spark, str(tmp_path / "store")).count() == 17


def test_word_job_reads_text_lines_from_files(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("the cat\nthe dog\r\n")
    with bz2.open(folder / "b.txt.bz2", "wt") as fh:
        fh.write("dog the\n")
    jobs.run_ranked_job(spark, "words", str(folder), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["the\t3", "dog\t2", "cat\t1"]


def test_support_floor_and_labels(spark):
    from contrail.operators.ranking import label_codes, min_support

    metric = spark.createDataFrame([("A", 30), ("B", 5), ("Z", 40)], "code string, n_obs long")
    labels = spark.createDataFrame([("A", "Carrier"), ("B", "Weather")], "code string, label string")
    kept = {r.code for r in min_support(metric, "n_obs", 25).collect()}
    assert kept == {"A", "Z"}
    named = {r.code: r.label for r in label_codes(metric, labels, "code").collect()}
    assert named == {"A": "Carrier", "B": "Weather", "Z": None}


def test_jobs_resume_and_rerun_without_duplicates(spark, edge_dir, tmp_path):
    flights = read_flight_files(spark, edge_dir)
    root = str(tmp_path / "prefixes")
    jobs.run_progressive_job(spark, "taxi", flights, root, years=[1987, 1995])
    again = jobs.run_progressive_job(spark, "taxi", flights, root)
    assert [t["through_year"] for t in again] == [1987, 1995, 2008]
    assert all(t["seconds"] is not None for t in again)

    header = ",".join(FLIGHT_FIELDS)
    good = _line(("1999", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", "NA"))
    rows = [("drop-1/f.csv", 0, header), ("drop-1/f.csv", 10, good), ("drop-1/f.csv", 20, good + ",")]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    jobs.ingest_lines(lines, table, bad)
    jobs.ingest_lines(lines, table, bad)
    other = spark.createDataFrame([("drop-2/g.csv", 0, good)], "path string, offset long, line string")
    jobs.ingest_lines(other, table, bad)
    assert sorted((r.source_dir, r.offset) for r in spark.read.parquet(table).collect()) == [("drop-1", 10), ("drop-2", 0)]
    assert spark.read.parquet(bad).count() == 1


def test_render_and_raw_line_jobs_from_files(spark, tmp_path):
    from contrail.__main__ import main
    from contrail.operators.ranking import sort_metric_desc

    runs = tmp_path / "results" / "run-1" / "cancel"
    runs.mkdir(parents=True)
    (runs / "part-r-00000").write_text("A\t317868\nB\t16777217\nbad\n")
    report = main(["render", str(runs), str(tmp_path / "rendered")])
    assert report == {"lines": 2}
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "rendered")).collect()) == ["A\t317868.0", "B\t1.6777216E7"]

    header = ",".join(FLIGHT_FIELDS)
    good = _line(("2001", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", None))
    late = _line(("2001", "B6", "30", "4", "JFK", "LAX", "5", "6", "0", None))
    raw = tmp_path / "raw"
    raw.mkdir()
    with bz2.open(raw / "2001.csv.bz2", "wt") as fh:
        fh.write("\n".join([good, header, late, "", good.replace(",3,4,", ",abc,4,")]) + "\n")
    report = main(["rank-lines", str(raw), str(tmp_path / "ranked"), "--quarantine", str(tmp_path / "q")])
    assert report == {"quarantined_lines": 1}
    assert [r.value for r in spark.read.text(str(tmp_path / "ranked")).collect()] == ["AA\t1.0", "B6\t0.0"]

    metric = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 5.0)], "key string, value double")
    assert [r.key for r in sort_metric_desc(metric).collect()] == ["c", "a", "b"]


def test_every_flight_measure_runs_as_a_job(spark, edge_dir, tmp_path):
    for name, (_, _, _, kind) in jobs.MEASURES.items():
        if kind != "flights":
            continue
        report = jobs.run_ranked_job(spark, name, edge_dir, str(tmp_path / name))
        assert report["quarantined_rows"] == 0
        assert spark.read.text(str(tmp_path / name)).count() > 0


def test_command_line_covers_every_job(spark, edge_dir, tmp_path):
    from contrail.__main__ import main

    assert main(["dedupe", edge_dir, str(tmp_path / "dedup")])["copies_removed"] == 0
    assert [p["through_year"] for p in main(["progressive", "ontime", edge_dir, str(tmp_path / "prog")])["prefixes"]] == [
        1987, 1995, 2008,
    ]
    lines_dir = tmp_path / "landing" / "drop-1"
    lines_dir.mkdir(parents=True)
    good = _line(("1999", "AA", "3", "4", "JFK", "LAX", "5", "6", "0", "NA"))
    (lines_dir / "1999.csv").write_text(",".join(FLIGHT_FIELDS) + "\n" + good + "\n\n" + good + ",\n")
    counts = main(["ingest", str(lines_dir), str(tmp_path / "table"), str(tmp_path / "bad")])
    assert counts == {"kept": 1, "skipped": 2, "quarantined": 1}
    metrics_dir = tmp_path / "results" / "run-1" / "taxi"
    metrics_dir.mkdir(parents=True)
    (metrics_dir / "part-r-00000").write_text("JFK\t6.3333335\nBOS\t2\nnope\n")
    assert main(["resort", str(tmp_path / "results"), str(tmp_path / "resorted")]) == {"invalid_lines": 1}
    landing = tmp_path / "flights-landing"
    read_flight_files(spark, f"{edge_dir}/*.csv*").write.parquet(str(landing / "a"))
    assert main(["stream", "cancel", str(landing), str(tmp_path / "state")]) == {"keys": 5}


def test_year_prefixes_on_the_edge_cases(spark, edge_dir):
    from contrail.operators.progressive import cumulative_on_time, unchanged_taxi_averages

    flights = read_flight_files(spark, edge_dir)
    got = sorted((r.through_year, r.carrier, r.n_on_time, r.n_flights) for r in cumulative_on_time(flights).collect())
    assert got == [
        (1987, "AA", 1, 2), (1987, "ML (1)", 1, 1),
        (1995, "AA", 1, 3), (1995, "HA", 1, 1), (1995, "ML (1)", 1, 1),
        (2008, "AA", 1, 4), (2008, "B6", 1, 2), (2008, "HA", 1, 1), (2008, "ML (1)", 1, 1),
    ]
    unchanged = {(r.through_year, r.airport, r.n_new_obs) for r in unchanged_taxi_averages(flights).collect()}
    assert unchanged == {(2008, "HNL", 0), (2008, "LAX", 0), (2008, "RCA", 0), (2008, "SKA", 0), (2008, "JFK", 2)}


def test_field_coverage_shows_when_fields_start(spark, edge_dir):
    from contrail.operators.quality import field_coverage_by_year

    got = {r.file_year: (r.n_taxi_legs, r.n_cancelled, r.n_coded) for r in field_coverage_by_year(read_flight_files(spark, edge_dir)).collect()}
    assert got == {1987: (0, 2, 0), 1995: (7, 1, 0), 2008: (4, 5, 4)}


def test_taxi_extremes_with_support_floor_and_exclusions(spark, edge_dir):
    flights = read_flight_files(spark, edge_dir)
    top = taxi.airport_taxi_extremes(flights, k=2, exclude=("JFK",))
    assert [(r.side, r.rank, r.airport) for r in top.orderBy("side", "rank").collect()] == [
        ("highest", 1, "BOS"), ("highest", 2, "HNL"), ("lowest", 1, "RCA"), ("lowest", 2, "SKA"),
    ]
    supported = taxi.airport_taxi_extremes(flights, k=3, min_obs=3)
    assert {r.airport for r in supported.collect()} == {"JFK", "HNL"}
    assert cancellations.top_cancellation_reason(
        flights, spark.createDataFrame([("A", "Carrier")], "code string, description string")
    ).collect()[0].code == "A"


def test_blank_lines_and_mid_file_headers_are_skipped(spark, tmp_path):
    # Made-up yearly file with a blank line, a repeated header and a malformed taxi value.
    header = ",".join(FLIGHT_FIELDS)
    ok = _line(("2002", "AA", "3", "4", "JFK", "LAX", "1.5", "6", "0", None))
    bad_taxi = _line(("2002", "AA", "3", "4", "JFK", "LAX", "abc", "6", "0", None))
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "2002.csv").write_text("\n".join([ok, "", header, bad_taxi, ""]) + "\n")
    report = jobs.run_ranked_job(spark, "taxi", str(folder), str(tmp_path / "out"), quarantine_path=str(tmp_path / "q"))
    assert report["quarantined_rows"] == 1
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["TaxiIn"]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["JFK\t6.0", "LAX\t1.5"]
