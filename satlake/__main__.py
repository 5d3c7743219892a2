"""Command line: run the ledger jobs or a named query with spark-submit or ``python -m satlake``.

    python -m satlake pipeline SRC DST [--format csv|parquet] [--files N] [--text]
    python -m satlake decode SRC DST [--format ...] [--files N] [--text]
    python -m satlake flows INPUTS_CSV OUTPUTS_CSV DST [--format ...] [--files N]
    python -m satlake query NAME DATA_DIR [--out PATH]

``pipeline`` turns a raw block file into the five ledger tables (plus the
quarantine of undecodable lines); ``decode`` writes the first four;
``flows`` shares exported transactions among their payers; ``query`` runs one
of :mod:`satlake.plans.queries` on a data folder and writes or shows it.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="satlake", description="Bitcoin ledger jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name, help_text in (("pipeline", "raw block file to the five ledger tables"),
                            ("decode", "raw block file to transactions, outputs, input_refs and inputs")):
        c = sub.add_parser(name, help=help_text)
        c.add_argument("src")
        c.add_argument("dst")
        c.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        c.add_argument("--files", type=int, default=None, help="merge each table into this many files")
        c.add_argument("--text", action="store_true", help="the block file is plain text, not Parquet")
    f = sub.add_parser("flows", help="payer-to-payee flows from exported inputs and outputs (CSV)")
    f.add_argument("inputs")
    f.add_argument("outputs")
    f.add_argument("dst")
    f.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    f.add_argument("--files", type=int, default=None)
    q = sub.add_parser("query", help="run a named query over a data folder")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from satlake.plans import jobs
    from satlake.plans import queries as q
    from satlake.session import recommended_session
    from satlake.sources import exports

    spark = recommended_session(app_name=f"satlake-{args.command}")
    if args.command == "pipeline":
        jobs.run_pipeline(spark, args.src, args.dst, args.format, "text" if args.text else "parquet", args.files)
    elif args.command == "decode":
        jobs.decode_and_resolve(spark, args.src, args.dst, args.format, "text" if args.text else "parquet",
                                args.files)
    elif args.command == "flows":
        jobs.flows_from_exports(spark, exports.read_inputs_csv(spark, args.inputs),
                                exports.read_outputs_csv(spark, args.outputs), args.dst, args.format, args.files)
    else:
        if args.name.startswith("_") or args.name not in q.__all__:
            print(f"unknown query {args.name!r}; one of: {', '.join(sorted(q.__all__))}", file=sys.stderr)
            return 2
        df = getattr(q, args.name)(spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
