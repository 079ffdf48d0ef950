"""Declared load schemas: field lists of (name, type, mode) turned into Spark types.

A load schema is declared, never inferred: columns bind to CSV fields by position and the
header's names are ignored. Type names are matched ignoring case.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type name -> Spark SQL type name.
TYPE_NAMES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "NUMERIC": "decimal(38,9)",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "decimal(38,9)": T.DecimalType(38, 9),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type_name(declared: str) -> str:
    """Spark SQL type name of a declared type; unknown types raise ``ValueError``."""
    try:
        return TYPE_NAMES[declared.strip().upper()]
    except KeyError:
        raise ValueError(f"unsupported declared type: {declared!r}") from None


def struct_from_fields(fields: list[tuple[str, str, str]]) -> T.StructType:
    """A ``StructType`` from (name, type, mode) triples in column order.

    ``REQUIRED`` fields are non-nullable; reader schemas ignore that flag, so loads check it
    themselves (see :func:`tableflow.sources.csv.read_csv`).
    """
    return T.StructType(
        [
            T.StructField(name, _SPARK_TYPES[spark_type_name(type_)], (mode or "").upper() != "REQUIRED")
            for name, type_, mode in fields
        ]
    )


def struct_from_text(text: str) -> T.StructType:
    """A ``StructType`` from the compact form ``name:TYPE,name:TYPE``; all fields nullable."""
    fields = []
    for part in text.split(","):
        name, colon, type_ = part.strip().partition(":")
        if not name or not colon:
            raise ValueError(f"expected name:TYPE, found {part!r}")
        fields.append((name, type_, "NULLABLE"))
    return struct_from_fields(fields)


def structs_from_json(text: str) -> dict[str, T.StructType]:
    """Schemas by table from a JSON object of field lists.

    Each field is an object with name, type and, if not NULLABLE, mode.
    """
    return {
        table: struct_from_fields([(f["name"], f["type"], f.get("mode", "NULLABLE")) for f in fields])
        for table, fields in json.loads(text).items()
    }


def column_type(declared: Column) -> Column:
    """Column form of :func:`spark_type_name`; an unknown type fails the job."""
    key = F.upper(F.trim(declared))
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, spark_name in TYPE_NAMES.items():
        expr = expr.when(key == name, F.lit(spark_name))
    return expr.otherwise(F.raise_error(F.concat(F.lit("unsupported declared type: "), declared)))


def load_schema_types(schema_fields: DataFrame) -> DataFrame:
    """One row per declared column: table, position, name, Spark type and nullability."""
    return schema_fields.select(
        "table_name",
        "position",
        F.col("name").alias("column_name"),
        column_type(F.col("type")).alias("column_type"),
        (F.upper(F.col("mode")) != "REQUIRED").alias("nullable"),
    )


def declared_schemas(schema_fields: DataFrame) -> dict[str, T.StructType]:
    """Every table's ``StructType`` from a schema-field table.

    Field lists are metadata - one row per declared column - so they are brought to the
    driver to build reader schemas. Duplicate rows for one (table, position) are copies.
    """
    rows = (
        schema_fields.select("table_name", "position", "name", "type", "mode")
        .dropDuplicates(["table_name", "position"])
        .collect()
    )
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    schemas = {}
    for table, rs in by_table.items():
        ordered = sorted(rs, key=lambda r: r["position"])
        schemas[table] = struct_from_fields([(r["name"], r["type"], r["mode"]) for r in ordered])
    return schemas
