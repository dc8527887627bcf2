"""Command line: anonymize a folder of trajectory text lines.

    python -m tracemask INPUT OUTPUT PICKS M K

Reads every line under INPUT (items separated by a comma and one space),
writes the cleaned lines to OUTPUT (one per input line, blank when emptied)
and the picked items, one per line in pick order, to PICKS. Both outputs must
not exist yet. Paths are full URIs (file:, hdfs:, s3a: and so on); the
session's ``spark.checkpoint.dir`` should point to shared storage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tracemask.plans.lines import anonymize_text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracemask", description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("picks")
    parser.add_argument("m", type=int)
    parser.add_argument("k", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tracemask").getOrCreate()
    try:
        anonymize_text(spark, args.input, args.output, args.picks, args.m, args.k)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
