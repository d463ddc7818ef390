"""Run one job from the command line and write its result.

    python -m triagekit JOB DATA_DIR [--param NAME=VALUE ...] [--out PATH] [--format parquet|csv|json]
    python -m triagekit --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from triagekit.plans import dashboard, reports, streams

MODULES = (reports, dashboard, streams)


def _value(text: str):
    """A parameter value: a JSON list or object when it parses as one, else the text."""
    if text[:1] in "[{":
        try:
            return json.loads(text)
        except ValueError:
            return text
    return text


def jobs() -> dict:
    """Every job: a public function of (spark, data_dir, ...) in the plans modules."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="triagekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    from triagekit.session import get_session
    spark = get_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = registry[args.job](spark, args.data_dir, **params)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
