"""Command line for the batch jobs, for use with spark-submit or python -m.

    python -m tallyloom tokens   INPUT OUTPUT [--text] [--column content]
    python -m tallyloom licenses INPUT OUTPUT [--text] [--quarantine PATH] [--fail-on-malformed]
    python -m tallyloom flags    ALIGNMENTS OUTPUT [--refs PATH --read-groups PATH | --bam]
    python -m tallyloom variants READS REFS OUTPUT
    python -m tallyloom combine  INPUT OUTPUT [--text] [--single-file]

INPUT is a Parquet table (the default) or, with --text, raw text files.  The
OUTPUT folder must not exist; it appears only when the job succeeds.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyloom.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyloom")
    sub = parser.add_subparsers(dest="job", required=True)
    t = sub.add_parser("tokens", help="count tokens, write token<TAB>n sorted by token")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("--text", action="store_true")
    t.add_argument("--column", default="content")
    lic = sub.add_parser("licenses", help="daily license usage report")
    lic.add_argument("input")
    lic.add_argument("output")
    lic.add_argument("--text", action="store_true")
    lic.add_argument("--quarantine")
    lic.add_argument("--fail-on-malformed", action="store_true")
    f = sub.add_parser("flags", help="alignment flag counter report")
    f.add_argument("alignments")
    f.add_argument("output")
    f.add_argument("--refs")
    f.add_argument("--read-groups")
    f.add_argument("--bam", action="store_true")
    v = sub.add_parser("variants", help="variants of targeted sequencing")
    v.add_argument("reads")
    v.add_argument("refs")
    v.add_argument("output")
    c = sub.add_parser("combine", help="all lines sorted, with byte offsets")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--text", action="store_true")
    c.add_argument("--single-file", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyloom-{args.job}").getOrCreate()
    fmt = "text" if getattr(args, "text", False) else "parquet"
    if args.job == "tokens":
        jobs.run_token_count_job(spark, args.input, args.output, input_format=fmt, column=args.column)
    elif args.job == "licenses":
        jobs.run_license_usage_job(
            spark,
            args.input,
            args.output,
            quarantine_path=args.quarantine,
            input_format=fmt,
            on_malformed="fail" if args.fail_on_malformed else "drop",
        )
    elif args.job == "flags":
        jobs.run_alignment_summary_job(
            spark,
            args.alignments,
            args.output,
            refs_path=args.refs,
            read_groups_path=args.read_groups,
            input_format="bam" if args.bam else "parquet",
        )
    elif args.job == "variants":
        jobs.run_panel_variant_job(spark, args.reads, args.refs, args.output)
    else:
        jobs.run_file_combine_job(spark, args.input, args.output, single_file=args.single_file, input_format=fmt)


if __name__ == "__main__":
    main()
