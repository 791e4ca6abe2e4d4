"""Run one job or report from the command line.

    python -m gamepulse <name> <tables_dir> [--out <folder>] [--as-of 'YYYY-MM-DD HH:MM:SS']

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. The session's shared folder (``spark.checkpoint.dir``) must be set by
the cluster, or by ``--shared`` for a local run.
"""

from __future__ import annotations

import argparse
import inspect

from gamepulse import runs
from gamepulse.session import create_session


def available() -> list[str]:
    return sorted(name for name, fn in vars(runs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == runs.__name__ and name != "run_time")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gamepulse")
    parser.add_argument("name", choices=available())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--shared", help="shared folder when the cluster names none")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = create_session(args.master)
    if args.shared and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.shared)
    if args.as_of:
        spark.conf.set("gamepulse.as_of", args.as_of)
    result = getattr(runs, args.name)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
