"""Run one job from the command line.

    python -m blotter <job> <tables_dir> [--out PATH] [--show N]
    python -m blotter --list

On a cluster, ship the package with ``--py-files`` and call
``blotter.__main__.main([...])`` from the submitted script.

The job's result is written as Parquet to ``--out`` (replacing it) or its
first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from blotter import jobs
from blotter.session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and hasattr(fn, "__wrapped__"):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(f"blotter-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
