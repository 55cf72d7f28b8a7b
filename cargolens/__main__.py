"""Command line: run the load or any job against an extract folder.

    python -m cargolens load /data/extract
    python -m cargolens run reporting.supplier_delay_ranking /data/extract n=5 --show 20
    python -m cargolens run reporting.kpi_summary /data/extract --out /data/out/kpi

Jobs are named ``<module>.<function>`` from ``cargolens.plans`` (etl,
reporting, changes, modeling, simulation) or ``cargolens.streaming.changes``.
Parameters are ``key=value`` (integers are converted).
"""

from __future__ import annotations

import argparse
import importlib

from cargolens.session import build_session

MODULES = {
    "etl": "cargolens.plans.etl",
    "reporting": "cargolens.plans.reporting",
    "changes": "cargolens.plans.changes",
    "modeling": "cargolens.plans.modeling",
    "simulation": "cargolens.plans.simulation",
    "streaming": "cargolens.streaming.changes",
}


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return None if text == "none" else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cargolens")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="full refresh of an extract's warehouse")
    load.add_argument("source")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="<module>.<function>, e.g. reporting.kpi_summary")
    run.add_argument("source")
    run.add_argument("params", nargs="*", help="key=value parameters")
    run.add_argument("--out", help="write the result as parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "load":
        from cargolens.plans import etl

        etl.etl_star_build(spark, args.source).show(50, truncate=False)
        return
    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(MODULES[module_name]), func_name)
    params = dict(p.split("=", 1) for p in args.params)
    result = job(spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
