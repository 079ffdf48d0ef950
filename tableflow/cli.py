"""Command-line entry for the scheduled jobs: ``python -m tableflow <job> ...``.

Jobs:

* ``elt`` - load ``<bucket>/data/{Questions,Answers,Tags}.csv`` by the declared schemas,
  compute the user-year report into a staging table, export it as
  ``<bucket>/data/final_grouped.csv``, drop the stage and deliver the data files;
* ``text-to-table`` - replace a table with six-field name records from text files,
  skipping each file's header line;
* ``text-to-topic`` - publish every line of the files matching a pattern on a topic.

Run it with ``spark-submit`` (or any Python with PySpark); the session comes from
``SparkSession.builder.getOrCreate()``.
"""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from pyspark.sql import SparkSession

from tableflow.plans import jobs
from tableflow.schemas import declared_schemas, structs_from_json
from tableflow.sinks.delivery import FolderTransport
from tableflow.sinks.tables import open_warehouse
from tableflow.sources.text import read_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tableflow")
    sub = p.add_subparsers(dest="job", required=True)

    elt = sub.add_parser("elt", help="load, query, export, clean up and deliver")
    elt.add_argument("--bucket", required=True, help="folder holding data/<table>.csv")
    declared = elt.add_mutually_exclusive_group(required=True)
    declared.add_argument("--schema-fields", help="Parquet table of declared fields")
    declared.add_argument("--schema-map", help="JSON file of field lists by table; all of them load")
    elt.add_argument("--database", required=True, help="catalog database of the loaded tables")
    elt.add_argument("--warehouse", required=True, help="folder for the tables' versions")
    elt.add_argument("--remote", required=True, help="folder (or URI) receiving delivered files")
    elt.add_argument("--receipts", required=True, help="folder for the receipts of all runs")

    elt.add_argument("--tables", nargs="+", help="tables to load, if not the usual ones")
    elt.add_argument("--sql-file", help="query over the loaded tables, named in braces")

    t2t = sub.add_parser("text-to-table", help="name-file lines to a table")
    t2t.add_argument("--input", required=True, help="file pattern of the name files")
    t2t.add_argument("--output", required=True, help="table as database.table")
    t2t.add_argument("--warehouse", required=True, help="folder for the table's versions")

    topic = sub.add_parser("text-to-topic", help="publish every line of some files")
    topic.add_argument("--input-file-pattern", required=True, help="files to read")
    topic.add_argument("--output-topic", required=True, help="topic folder, or topic name of a broker")
    topic.add_argument("--kafka-servers", help="bootstrap servers of the broker")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Parse ``argv``, run the job and return a small summary (also printed as JSON)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tableflow-{args.job}").getOrCreate()
    if args.job == "elt":
        if args.schema_map:
            schemas = structs_from_json(Path(args.schema_map).read_text(encoding="utf-8"))
            tables = args.tables or schemas
        else:
            schemas = declared_schemas(spark.read.parquet(args.schema_fields))
            tables = args.tables or jobs.ELT_TABLES
        wh = open_warehouse(spark, args.database, args.warehouse)
        out = jobs.warehouse_elt(
            spark,
            args.bucket,
            schemas,
            wh,
            FolderTransport(args.remote),
            args.receipts,
            tables=tuple(tables),
            sql=Path(args.sql_file).read_text(encoding="utf-8") if args.sql_file else None,
        )
        summary = {"job": "elt", "exported_rows": out.count()}
    elif args.job == "text-to-table":
        database, _, table = args.output.rpartition(".")
        if not database or not table:
            raise SystemExit("--output must be database.table")
        wh = open_warehouse(spark, database, args.warehouse)
        lines = read_lines(spark, args.input).withColumnRenamed("value", "line")
        out = jobs.text_to_table(spark, lines, wh, table)
        summary = {"job": "text-to-table", "table": args.output, "rows": out.count()}
    else:
        jobs.text_to_topic(spark, args.input_file_pattern, args.output_topic, kafka_servers=args.kafka_servers)
        summary = {"job": "text-to-topic", "topic": args.output_topic}
    print(json.dumps(summary))
    return summary
