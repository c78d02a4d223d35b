"""Command line: run one named job over a data folder and write its result.

    python -m dinewise <job> <data_dir> <output_path> [--format parquet|csv]
    python -m dinewise --list

The session comes from spark-submit (or a local session when run directly);
on a cluster set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from dinewise import jobs
from dinewise.session import build_session, ensure_checkpoint_dir


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dinewise")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--large-input", action="store_true", help="settings for multi-terabyte inputs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    spark = build_session(large_input=args.large_input)
    ensure_checkpoint_dir(spark)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        if args.format == "csv":
            from dinewise.sources.files import write_csv

            write_csv(df, args.output)
        else:
            df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
