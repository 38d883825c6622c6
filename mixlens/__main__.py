"""Run one job from the command line.

    python -m mixlens JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name such as ``annual_energy`` or ``data_card``; DATA_DIR holds
the stored tables as ``<name>.parquet``. With ``--out`` the result is written
as Parquet (replacing earlier output); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from mixlens.plans import card_jobs, energy_jobs, export_jobs, model_jobs, profile_jobs, quality_jobs, stream_jobs
from mixlens.session import build_session

MODULES = [energy_jobs, profile_jobs, card_jobs, export_jobs, quality_jobs, stream_jobs, model_jobs]


def jobs() -> dict:
    """Every public (spark, data_dir) job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and code.co_argcount == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mixlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(available))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
