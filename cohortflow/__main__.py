"""Command line: ``python -m cohortflow list`` or
``python -m cohortflow run NAME --input DIR [--output DIR] [--show N]``.

``--input`` is the folder holding the raw tables as ``<table>.parquet``. With ``--output``,
the job writes its declared outputs there (reports, profiles, models' reports); the result
itself is also written as Parquet under ``<output>/results/<NAME>``. Existing outputs are never
written over: use a new output folder for each run.
"""

from __future__ import annotations

import argparse
import inspect

from cohortflow import jobs
from cohortflow.session import build_session


def job_names() -> list[str]:
    """Names of the runnable analyses."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and "base_dir" in inspect.signature(fn).parameters
        and "out_dir" in inspect.signature(fn).parameters
    )


def describe(name: str) -> str:
    """First docstring line of the job, or of the plan function of the same name."""
    from cohortflow.plans import cards, cohorts, feed_reports, models, patient_graph, patients, profiling, sales

    candidates = [getattr(jobs, name)] + [getattr(m, name) for m in (sales, cards, patients, cohorts, profiling, patient_graph, models, feed_reports) if hasattr(m, name)]
    for fn in candidates:
        doc = inspect.getdoc(fn)
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="cohortflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name", choices=job_names())
    run.add_argument("--input", required=True, help="folder with <table>.parquet files")
    run.add_argument("--output", help="folder for the written outputs")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--master", default=None, help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        names = job_names()
        width = max(len(n) for n in names)
        print("\n".join(f"{n.ljust(width)}  {describe(n)}" for n in names))
        return
    spark = build_session(args.master)
    result = getattr(jobs, args.name)(spark, args.input, args.output)
    if args.output:
        written = f"{args.output.rstrip('/')}/results/{args.name}"
        result.write.parquet(written)
        result = spark.read.parquet(written)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
