"""Command-line runner for the file-to-file jobs, for use with spark-submit.

    python -m linecraft word-count <input folder> <output folder>
    python -m linecraft map-join <orders path> <products path> <output folder>
    python -m linecraft reduce-join <input folder> <output folder>

Settings come from the Spark configuration (``--conf`` or
``spark-defaults.conf``); see :data:`linecraft.session.RECOMMENDED_CONF`.
A job that rejects its input exits with status 1 and prints the reason.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException

from linecraft.operators.joins import MalformedInputError, UnmatchedKeyError
from linecraft.plans.jobs import map_join_files, reduce_join_folder
from linecraft.plans.words import count_words_in_folder
from linecraft.session import build_session, scratch_removed_after


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linecraft", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    wc = jobs.add_parser("word-count", help="count space-separated tokens; refuses an existing output")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--single-file", action="store_true", help="write one sorted file")
    mj = jobs.add_parser("map-join", help="label order lines with product names; replaces the output")
    mj.add_argument("orders")
    mj.add_argument("products")
    mj.add_argument("output")
    rj = jobs.add_parser("reduce-join", help="group orders and products by id; replaces the output")
    rj.add_argument("input")
    rj.add_argument("output")
    rj.add_argument("--recursive", action="store_true", help="also read files in subfolders")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"linecraft-{args.job}")
    try:
        with scratch_removed_after(spark):
            if args.job == "word-count":
                count_words_in_folder(spark, args.input, args.output, single_file=args.single_file)
            elif args.job == "map-join":
                map_join_files(spark, args.orders, args.products, args.output)
            else:
                reduce_join_folder(spark, args.input, args.output, recursive=args.recursive)
    except (MalformedInputError, UnmatchedKeyError) as exc:
        print(f"linecraft {args.job}: {exc}", file=sys.stderr)
        return 1
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc):
            raise
        print(f"linecraft {args.job}: output {args.output} already exists", file=sys.stderr)
        return 1
    return 0
