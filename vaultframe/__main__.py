"""Command line: list the jobs, or run one over a table folder.

    python -m vaultframe list
    python -m vaultframe run branch_performance /data/bank --result /data/out/branch_performance
    python -m vaultframe run post_all_cash /data/bank --out-dir /shared/runs --master local[8]
    python -m vaultframe run freeze_accounts /data/bank --param limit=500.00
    python -m vaultframe run protect_identifiers /data/bank --key-file /secure/ssn.key

``run`` computes the job and writes its result table as Parquet to
``--result`` (a new folder), or prints the first rows when no path is given.
Jobs that write their own outputs put them under ``--out-dir`` (default: the
session's settings, see ``vaultframe.session``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vaultframe.plans import decisions, insights, ledgers, quality, reporting, streams

PLAN_MODULES = (reporting, decisions, insights, ledgers, quality, streams)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, data_dir, ...)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaultframe", description="Retail-banking data jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a table folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--result", help="folder to write the result table to (must not exist)")
    run.add_argument("--out-dir", help="root folder for the job's own outputs")
    run.add_argument("--master", help="Spark master, when not given by spark-submit")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a keyword parameter of the job, such as as_of=2025-04-15 or limit=1000.00")
    run.add_argument("--key-file", help="file holding the 32-byte key, for protect_identifiers")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'list'")
    from vaultframe.session import OUTPUT_DIR_CONF, build_session

    conf = {OUTPUT_DIR_CONF: args.out_dir} if args.out_dir else {}
    spark = build_session(args.master, app_name=f"vaultframe-{args.job}", conf=conf)
    params = dict(p.split("=", 1) for p in args.param)
    if args.key_file:
        with open(args.key_file, "rb") as handle:
            params["key"] = handle.read()
    result = available[args.job](spark, args.data_dir, **params)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
