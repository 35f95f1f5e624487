"""Command line: run one job over a data folder.

    python -m clickcredit list
    python -m clickcredit run attribution_full_build /data/events --master local[8] --show 20
    python -m clickcredit run dashboard_refresh /data/events --output /data/out/dashboard

The data folder holds ``web_events.parquet``, ``conversion_feed.parquet`` and
``mart_prior.parquet``. Jobs that store tables write below the folder named
by ``spark.checkpoint.dir`` (``--work-dir`` sets it when the cluster does not).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickcredit.operators.quality import enforce
from clickcredit.plans import attribution, dashboard, events, live, models, quality, stored, streams
from clickcredit.session import build_session, new_run_dir

MODULES = (events, attribution, stored, dashboard, quality, live, streams, models)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if named == ["spark", "data_dir"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickcredit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--master")
    run.add_argument("--work-dir", help="shared folder for stored tables, if the cluster sets none")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--enforce-checks", action="store_true", help="fail when a column check fails")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    extra = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else None
    spark = build_session(f"clickcredit-{args.job}", master=args.master, extra_conf=extra)
    result = catalog[args.job](spark, args.data_dir)
    enforced = args.enforce_checks and args.job == "quality_checks_run"
    output = args.output or (f"{new_run_dir(spark, 'checks')}/report" if enforced else None)
    if output:
        result.write.mode("overwrite").parquet(output)
        result = spark.read.parquet(output)
    if enforced:
        print(f"report stored in {output}")
        enforce(result)
    if args.show:
        result.show(args.show, truncate=False)
    if not output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
