"""The command-line jobs run end to end and reject missing arguments."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tableflow.cli import main
from tableflow.sinks.topic import read_topic


def test_text_to_table_and_topic(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/a.csv", "wb") as f:
        f.write(b"state,gender,year,name,number,created_date\nKS,F,1923,Dorothy,654,11/28/2016\n")
    out = main(["text-to-table", "--input", f"{root}/in/*.csv", "--output", "cli_db.usa_names",
                "--warehouse", f"{root}/wh"], spark=spark)
    assert out["rows"] == 1
    assert [tuple(r) for r in spark.table("cli_db.usa_names").collect()] == [
        ("KS", "F", "1923", "Dorothy", "654", "11/28/2016")
    ]
    main(["text-to-topic", "--input-file-pattern", f"{root}/in/*.csv", "--output-topic", f"{root}/t"], spark=spark)
    assert read_topic(spark, f"{root}/t").count() == 2


def test_missing_arguments_fail_before_running(spark):
    with pytest.raises(SystemExit):
        main(["text-to-topic", "--input-file-pattern", "/nowhere/*.csv"], spark=spark)
    with pytest.raises(SystemExit):
        main(["text-to-topic", "--output-topic", "/nowhere/topic"], spark=spark)


def test_elt_command(spark):
    from .test_elt import _bucket

    bucket = _bucket()
    root = tempfile.mkdtemp(prefix="clielt-")
    fields = [
        ("Questions", 1, "Id", "INTEGER", "REQUIRED"), ("Questions", 2, "OwnerUserId", "STRING", "NULLABLE"),
        ("Questions", 3, "CreationDate", "STRING", "NULLABLE"), ("Questions", 4, "Score", "STRING", "NULLABLE"),
        ("Questions", 5, "Body", "STRING", "NULLABLE"),
        ("Answers", 1, "Id", "INTEGER", "REQUIRED"), ("Answers", 2, "OwnerUserId", "STRING", "NULLABLE"),
        ("Answers", 3, "CreationDate", "STRING", "NULLABLE"), ("Answers", 4, "Score", "STRING", "NULLABLE"),
        ("Answers", 5, "Body", "STRING", "NULLABLE"),
        ("Tags", 1, "Id", "INTEGER", "NULLABLE"), ("Tags", 2, "Tag", "STRING", "NULLABLE"),
    ]
    spark.createDataFrame(fields, "table_name string, position int, name string, type string, mode string") \
        .write.parquet(f"{root}/schema_fields.parquet")
    out = main(["elt", "--bucket", bucket, "--schema-fields", f"{root}/schema_fields.parquet",
                "--database", "cli_elt", "--warehouse", f"{root}/wh", "--remote", f"{root}/remote",
                "--receipts", f"{root}/receipts"], spark=spark)
    assert out["exported_rows"] == 8
    assert sorted(os.listdir(f"{root}/remote")) == ["Answers.csv", "Questions.csv", "Tags.csv", "final_grouped.csv"]


def test_elt_command_with_a_schema_map_and_sql(spark):
    from .test_elt import _bucket

    root = tempfile.mkdtemp(prefix="clielt-")
    fields = [{"name": "Id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "Tag", "type": "STRING"}]
    with open(f"{root}/schemas.json", "w") as f:
        json.dump({"Tags": fields}, f)
    with open(f"{root}/report.sql", "w") as f:
        f.write("SELECT Tag FROM {Tags} WHERE Id > 1")
    out = main(["elt", "--bucket", _bucket(), "--schema-map", f"{root}/schemas.json",
                "--sql-file", f"{root}/report.sql", "--database", "cli_map", "--warehouse", f"{root}/wh",
                "--remote", f"{root}/remote", "--receipts", f"{root}/receipts"], spark=spark)
    assert out["exported_rows"] == 1
    assert [t.name for t in spark.catalog.listTables("cli_map")] == ["tags"]
