"""Command line: run the full refresh or one named query.

    spark-submit --py-files warmspell.zip warmspell/__main__.py refresh \
        --source hdfs:///raw/climate --warehouse hdfs:///warehouse/climate
    python -m warmspell --master 'local[*]' query gold_country_indicators --source /data/raw --out /tmp/gold

Under ``spark-submit`` leave ``--master`` out so the cluster's master is used.
"""

from __future__ import annotations

import argparse
import inspect

from warmspell.plans import queries, refresh
from warmspell.session import build_session
from warmspell.sources.store import TableStore


def query_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="warmspell", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="build all bronze, silver, gold and prediction tables (resumable)")
    run.add_argument("--source", required=True, help="folder with the raw <input>.parquet or .csv files")
    run.add_argument("--warehouse", required=True, help="folder of the table store")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--run-id", default=None, help="resume or name a specific run")
    one = sub.add_parser("query", help="run one named query")
    one.add_argument("name", choices=query_names())
    one.add_argument("--source", required=True)
    one.add_argument("--out", default=None, help="write the result as Parquet here; otherwise print 20 rows")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "refresh":
        store = TableStore(spark, args.warehouse)
        refresh.climate_refresh(spark, args.source, store, fmt=args.format, run_id=args.run_id).show(truncate=False)
    else:
        result = getattr(queries, args.name)(spark, args.source)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
