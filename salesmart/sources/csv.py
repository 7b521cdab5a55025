"""Raw tables delivered as comma-separated text with a header row.

Columns are found by their names in the header, so files may hold them in any
order and hold others besides. Without a schema, types are inferred from the
text (an extra pass over each file), and a zip prefix such as ``01234`` may
come back as the number 1234; pass a schema to keep declared types.

A quoted value may span lines. Then a file can only be read from its start, in
one task. Few tables have such values, so a parallel pass looks for them first:
a line with an odd number of quotes begins or ends one. Files without any are
split over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.loads import full_load
from salesmart.sources.raw import RAW_TABLES, MissingTableError, SchemaMismatchError, require_columns
from salesmart.sources.storage import Warehouse, overwrite_counted

# White space around a value is data; the writer would cut it off by default.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What an empty field reads as before it turns into null. A quoted empty field stays an empty text, as it is not this.
NO_VALUE = "\x00no value\x00"


def has_values_across_lines(spark: SparkSession, path: str) -> bool:
    """Whether any quoted value of the text files at ``path`` holds a line break."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, table: str, path: str,
                   schema: T.StructType | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read one delimited table; a missing file or column raises an error naming it.

    With a ``schema``, its columns come back in its order and types, wherever
    the header has them. All files must have the header of the first one;
    another order or name stops the job that reads them, naming the file.
    ``multi_line`` says whether values span lines; by default that is found out.
    """
    plain = spark.read.options(**CSV_OPTIONS, nullValue=NO_VALUE)
    try:
        if multi_line is None:
            multi_line = has_values_across_lines(spark, path)
        reader = spark.read.options(**CSV_OPTIONS, nullValue=NO_VALUE, multiLine=multi_line)
        if schema is None:
            return reader.option("inferSchema", "true").csv(path)
        header = plain.csv(path).columns
    except AnalysisException as exc:
        raise MissingTableError(table, path, exc) from exc
    declared = {f.name.lower(): f for f in schema.fields}
    missing = [f.name for name, f in declared.items() if name not in map(str.lower, header)]
    if missing:
        raise SchemaMismatchError("raw tables lack required columns: " + ", ".join(f"{table}.{c}" for c in missing))
    stored = T.StructType([T.StructField(c, declared[c.lower()].dataType if c.lower() in declared else T.StringType())
                           for c in header])
    return reader.schema(stored).option("enforceSchema", "false").csv(path).select(*[f.name for f in schema.fields])


def ingest_csv_tables(spark: SparkSession, csv_paths: Mapping[str, str], warehouse: Warehouse,
                      schemas: Mapping[str, T.StructType] | None = None,
                      multi_line: bool | None = None) -> DataFrame:
    """Store each delimited raw table as Parquet under ``raw/``, replacing earlier copies.

    All files are opened and their columns checked before the first write.
    Returns (table_name, row_count, column_count), counted while writing.
    """
    for name in RAW_TABLES:
        if name not in csv_paths:
            raise MissingTableError(name, "<not given>")
    tables = {name: read_csv_table(spark, name, csv_paths[name], (schemas or {}).get(name), multi_line)
              for name in RAW_TABLES}
    require_columns({name: df.columns for name, df in tables.items()})
    with full_load(spark, warehouse, RAW_TABLES) as counts:
        for name, df in tables.items():
            counts[name] = overwrite_counted(df, warehouse.raw(name))
    rows = [(name, counts[name], len(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def write_csv_table(df: DataFrame, path: str, timestamps: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write a table as delimited text in the layout :func:`read_csv_table` reads."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
       .option("timestampNTZFormat", timestamps)
       .option("timestampFormat", timestamps)
       .csv(path))
