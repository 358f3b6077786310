"""Run one job from the command line.

    python -m eventlens list
    python -m eventlens JOB DATA_DIR [--out PATH] [--show N] [--master URL]
                                     [--state PATH] [--until DATE] [--as-of DATE]

DATA_DIR holds the raw feeds as ``<name>.parquet``. With ``--out`` the result
is written there as Parquet; otherwise its first rows are printed. Jobs that
persist tables of their own (quarantine, snapshots, stream state) put them in the
``--state`` folder, where incremental and streaming jobs go on from their last
run; without it they start afresh below ``spark.checkpoint.dir``. ``--until`` is
the last batch date an incremental job takes, ``--as-of`` a report's day.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventlens.jobs import JOBS
from eventlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventlens")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    options = {"out_dir": "--state", "until": "--until", "as_of": "--as-of"}
    for name, flag in options.items():
        parser.add_argument(flag, dest=name)
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    given = {name: getattr(args, name) for name in options if getattr(args, name)}
    for name in given.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {options[name]}")
    spark = build_session(f"eventlens-{args.job}", args.master)
    result = JOBS[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.parquet(args.out)  # refuses to replace an existing folder
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
