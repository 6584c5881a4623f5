"""Run one job over a folder of tables: ``python -m routewise JOB TABLES [--out PATH] [--show N]``.

Jobs are the functions of ``routewise.jobs`` (for example ``most_searched``,
``match_routes``, ``refresh_warehouse``).  With ``--out`` the result is
written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["analytics", "catalog", "search", "accounts", "changes", "warehouse", "exports", "streams", "engagement"]


def available_jobs() -> dict:
    jobs = {}
    for m in MODULES:
        mod = importlib.import_module(f"routewise.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    p = argparse.ArgumentParser(prog="routewise", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("tables", help="folder holding one Parquet table per name")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = p.parse_args(argv)
    from routewise.session import build_session
    spark = build_session(args.master or "local[*]")
    df = jobs[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
