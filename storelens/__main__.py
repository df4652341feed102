"""Run one job from the command line.

    python -m storelens <job> <root> [--show N] [--output DIR] [--save PATH]

``<job>`` is the name of any job of ``(spark, root)`` in ``storelens.plans``
or ``storelens.streaming`` (for example ``customer_rfm`` or
``ingest_orders``); ``<root>`` is the folder holding the extracts.  The
result is shown, or written as Parquet with ``--save``.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import catalogue, features, ingest, reports
from .session import OUTPUT_CONF, local_session
from .streaming import jobs as streaming
from .streaming import unpaid

_MODULES = (reports, features, catalogue, ingest, streaming, unpaid)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="folder for tables that jobs write")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = local_session()
    if args.output:
        spark.conf.set(OUTPUT_CONF, args.output)
    result = find_job(args.job)(spark, args.root)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
