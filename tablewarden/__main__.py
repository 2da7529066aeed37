"""Run one hospital job from the command line.

    spark-submit --py-files tablewarden.zip tablewarden/__main__.py hospital_audit_summary /data/hospital /shared/out/audit
    python -m tablewarden doctor_daily_load /data/hospital /tmp/daily --master local[8]

The job reads ``<data_dir>/<table>.parquet`` and its result is written as
Parquet to ``out_dir`` (jobs that write their own outputs also keep them under
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from tablewarden.plans import arrivals, audit, changes, checks, conform, load, patients, profile, relations, removals, reports, streams
from tablewarden.session import build_session

MODULES = (arrivals, audit, changes, checks, conform, load, patients, profile, relations, removals, reports, streams)


def available_jobs() -> dict:
    """Public functions taking (spark, data_dir) in the job modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            needed = [name for name, p in params.items() if p.default is p.empty]
            if needed == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tablewarden", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"tablewarden-{args.job}", master=args.master)
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
