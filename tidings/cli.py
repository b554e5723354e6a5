"""Command line: run a file-to-file job or write a report over a folder of tables.

    spark-submit --py-files tidings.zip tidings/cli.py analyze \
        --input lines/ --lemmas l.txt --stopwords s.txt --lexicon x.txt --out out/
    spark-submit --py-files tidings.zip tidings/cli.py report daily_sentiment --tables /data/posts --out /reports/daily
    python -m tidings reports            # list the report names

Run with ``spark.sql.session.timeZone=UTC`` and, on a cluster, ``spark.checkpoint.dir``
set to a folder every executor can reach.

Reports are the ``run_*`` functions of the plan and streaming modules; their
result is written as Parquet (or tab-separated text with ``--tsv``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidings.plans import analysis, collection, corpus, staged
from tidings.sources import text_files
from tidings.streaming import lines as line_stream
from tidings.streaming import statuses as status_stream

REPORT_MODULES = (analysis, collection, corpus, staged, status_stream, line_stream)


def reports() -> dict:
    """Report name -> function of (spark, tables folder)."""
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name[4:]] = getattr(module, name)
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidings", description="Social-post analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("analyze", help="preprocess dated lines; write daily sentiment and bucket word counts")
    for flag in ("--input", "--lemmas", "--stopwords", "--lexicon", "--out"):
        a.add_argument(flag, required=True)
    o = sub.add_parser("staged", help="the older cleaning, lemma, stop-word and sum-label jobs")
    for flag in ("--input", "--lemmas", "--stopwords", "--lexicon", "--out"):
        o.add_argument(flag, required=True)
    t = sub.add_parser("tfidf-files", help="TF-IDF of raw words per file of a directory; one sorted TSV")
    t.add_argument("--corpus", required=True)
    t.add_argument("--out", required=True)
    b = sub.add_parser("tfidf-buckets", help="TF-IDF from tab-separated bucket, word, count triples")
    b.add_argument("--counts", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--n-docs", type=int, default=15)
    s = sub.add_parser("prepare-search", help="search CSV files to dated lines per file, with column profiles")
    s.add_argument("--csv", required=True)
    s.add_argument("--out", required=True)
    m = sub.add_parser("prepare-stream", help="the stream capture CSV to dated lines")
    m.add_argument("--csv", required=True)
    m.add_argument("--out", required=True)
    r = sub.add_parser("report", help="write one report over a folder of tables")
    r.add_argument("name", choices=sorted(reports()))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--tsv", action="store_true", help="write tab-separated text instead of Parquet")
    sub.add_parser("reports", help="list the report names")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "reports":
        print("\n".join(sorted(reports())))
        return 0
    spark = SparkSession.builder.appName(f"tidings-{args.command}").getOrCreate()
    if args.command == "analyze":
        analysis.analyze_posts_job(spark, args.input, args.lemmas, args.stopwords, args.lexicon, args.out)
    elif args.command == "staged":
        staged.staged_sentiment_job(spark, args.input, args.lemmas, args.stopwords, args.lexicon, args.out)
    elif args.command == "tfidf-files":
        corpus.tfidf_by_file_job(spark, args.corpus, args.out)
    elif args.command == "tfidf-buckets":
        analysis.tfidf_by_bucket_job(spark, args.counts, args.out, args.n_docs)
    elif args.command == "prepare-search":
        collection.prepare_search_job(spark, args.csv, args.out)
    elif args.command == "prepare-stream":
        collection.prepare_stream_job(spark, args.csv, args.out)
    elif args.command == "report":
        df = reports()[args.name](spark, args.tables)
        if args.tsv:
            text_files.write_results(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
