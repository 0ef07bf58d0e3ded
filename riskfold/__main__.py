"""Run one job from the command line.

    python -m riskfold <job> <folder> [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to a new folder ``PATH``;
otherwise the first ``--show`` rows are printed.  ``python -m riskfold list``
prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from riskfold.jobs import catalogue


def main() -> None:
    parser = argparse.ArgumentParser(prog="riskfold")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    jobs = catalogue()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return
    if args.folder is None:
        parser.error("folder is required")
    spark = SparkSession.builder.appName(f"riskfold-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
