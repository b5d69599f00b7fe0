"""Command line: run the full study, or one named job, on a folder of raw tables.

    python -m areapanel study DATA_DIR OUT_DIR [--first 2007 --last 2011] [--csv [--single-line]]
    python -m areapanel job NAME DATA_DIR OUT_DIR

``study`` writes every panel, layer, catalog and quarantine table under
OUT_DIR and prints the rows written per layer. ``job`` writes the result of
one job from ``areapanel.jobs`` as Parquet under OUT_DIR.
"""

from __future__ import annotations

import argparse

from areapanel import jobs
from areapanel.plans.study import run_full_study
from areapanel.plans.window import StudyWindow
from areapanel.session import build_session
from areapanel.sources import Tables, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="areapanel")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("study", help="build and store both studies")
    s.add_argument("data_dir")
    s.add_argument("out_dir")
    s.add_argument("--first", type=int, default=2007)
    s.add_argument("--last", type=int, default=2011)
    s.add_argument("--csv", action="store_true", help="read the statistics from CSV files")
    s.add_argument("--single-line", action="store_true", help="no cell of the CSV files holds a line break, so large files can be split")
    s.add_argument("--master", default=None)
    j = sub.add_parser("job", help="run one job and store its result")
    j.add_argument("name")
    j.add_argument("data_dir")
    j.add_argument("out_dir")
    j.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "study":
        report = run_full_study(spark, Tables(spark, args.data_dir, args.csv, not args.single_line), args.out_dir,
                                StudyWindow(args.first, args.last))
        report.orderBy("geography", "kind", "period_from").show(100, truncate=False)
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown job {args.name}")
        write_table(fn(spark, args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
