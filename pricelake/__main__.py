"""Run one job over a folder of tables: ``python -m pricelake <job> <tables_dir> [--output PATH]``.

Without ``--output`` the first rows are shown; with it the result is saved as
Parquet (replacing that folder). ``python -m pricelake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pricelake.plans import enrich, gold, insights, publish, refresh, silver
from pricelake.session import build_session

MODULES = (gold, silver, insights, refresh, publish, enrich)


def available_jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, tables_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "load_", "read_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name.removeprefix("run_")] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pricelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="save the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the environment's")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(jobs))}")
    spark = build_session(f"pricelake-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
