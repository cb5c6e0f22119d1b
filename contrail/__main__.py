"""Command line: ``python -m contrail <command> ...``.

Commands:

- ``rank MEASURE INPUT OUTPUT``: rank a named measure (ontime, taxi, cancel, words, origin_ontime, ...) from raw files.
- ``progressive MEASURE INPUT OUTPUT``: one ranked folder per growing year prefix, with timings.
- ``store INPUT TABLE [--quarantine PATH]``: convert yearly files into the typed table partitioned by year.
- ``dedupe INPUT OUTPUT``: write the flight rows without repeated deliveries and report the copies removed.
- ``ingest LINES TABLE QUARANTINE``: parse raw yearly-file lines into the typed table.
- ``rank-lines INPUT OUTPUT``: the on-time ranking straight from raw yearly-file lines.
- ``resort METRIC_FILES OUTPUT``: re-sort earlier metric outputs, one sorted folder per input folder.
- ``render METRIC_FILES OUTPUT``: rewrite metric lines with single-precision numbers.
- ``stream MEASURE LANDING STATE``: keep a measure (ontime, taxi, cancel) current as flight files land.
"""

from __future__ import annotations

import argparse
import json

from contrail.plans import jobs
from contrail.session import build_session, tune_session
from contrail.sources.flights import read_flight_files
from contrail.sources.lines import read_lines_with_offsets
from contrail.sources.metrics import read_metric_files
from contrail.streaming import live


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Airline on-time analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    rank = sub.add_parser("rank", help="rank a measure and write key<TAB>value lines")
    rank.add_argument("measure", choices=sorted(jobs.MEASURES))
    rank.add_argument("input")
    rank.add_argument("output")
    rank.add_argument("--legacy-float", action="store_true")
    rank.add_argument("--quarantine")
    prog = sub.add_parser("progressive", help="one ranked folder per growing year prefix")
    prog.add_argument("measure", choices=[m for m, spec in jobs.MEASURES.items() if spec[3] == "flights"])
    prog.add_argument("input")
    prog.add_argument("output")
    store = sub.add_parser("store", help="typed flight table partitioned by file year")
    store.add_argument("input")
    store.add_argument("table")
    store.add_argument("--quarantine")
    dedupe = sub.add_parser("dedupe", help="drop repeated deliveries of identical rows")
    dedupe.add_argument("input")
    dedupe.add_argument("output")
    ingest = sub.add_parser("ingest", help="parse raw yearly-file lines into the typed table")
    ingest.add_argument("lines")
    ingest.add_argument("table")
    ingest.add_argument("quarantine")
    rank_lines = sub.add_parser("rank-lines", help="on-time ranking from raw yearly-file lines")
    rank_lines.add_argument("input")
    rank_lines.add_argument("output")
    rank_lines.add_argument("--quarantine")
    render = sub.add_parser("render", help="rewrite metric lines with single-precision numbers")
    render.add_argument("metric_files")
    render.add_argument("output")
    resort = sub.add_parser("resort", help="re-sort metric output folders")
    resort.add_argument("metric_files")
    resort.add_argument("output")
    resort.add_argument("--quarantine")
    stream = sub.add_parser("stream", help="keep a measure current as flight files land")
    stream.add_argument("measure", choices=sorted(live.STREAM_MEASURES))
    stream.add_argument("landing")
    stream.add_argument("state")
    stream.add_argument("--every", type=int, help="keep running, looking for new files every N seconds")
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = tune_session(build_session())
    if args.command == "rank":
        report = jobs.run_ranked_job(spark, args.measure, args.input, args.output, args.legacy_float, args.quarantine)
    elif args.command == "progressive":
        timings = jobs.run_progressive_job(spark, args.measure, read_flight_files(spark, args.input), args.output)
        report = {"prefixes": timings}
    elif args.command == "store":
        jobs.write_year_partitioned(read_flight_files(spark, args.input), args.table, args.quarantine)
        report = {"table": args.table}
    elif args.command == "dedupe":
        report = jobs.deduplicate_to(read_flight_files(spark, args.input), args.output)
    elif args.command == "ingest":
        report = jobs.ingest_lines(read_lines_with_offsets(spark, args.lines), args.table, args.quarantine)
    elif args.command == "rank-lines":
        report = jobs.raw_lines_ranking_job(spark, args.input, args.output, args.quarantine)
    elif args.command == "render":
        report = jobs.render_metrics_job(read_metric_files(spark, args.metric_files), args.output)
    elif args.command == "resort":
        report = jobs.metric_sort_job(spark, read_metric_files(spark, args.metric_files), args.output, args.quarantine)
    else:
        current = live.run_flight_measure_stream(spark, args.measure, args.landing, args.state, args.every)
        report = {"keys": current.count()}
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
