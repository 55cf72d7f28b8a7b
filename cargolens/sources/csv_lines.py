"""The order-line extract as CSV files: reader for the star build.

Files are UTF-8 with a header line; columns are found by name, whatever their
order in a file. Nothing between two commas is null, a pair of quotes an
empty text. Quoted text may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cargolens.operators.cleaning import FILE_ROWS
from cargolens.session import HadoopFS
from cargolens.sources.tables import ORDER_LINES_RAW, RAW_COLUMNS

BAD_LINE = "_bad_line"
# A null value that no file holds: the reader would otherwise also take quoted empty text for null.
_NO_TEXT = "\u0000null"


@dataclass
class CsvLines:
    """Typed lines with their position, as the star build takes them, and the text of lines that do not fit the schema."""

    lines: DataFrame
    bad_lines: DataFrame


def load_csv_order_lines(spark: SparkSession, folder: str, typed: str) -> CsvLines:
    """All CSV files of ``folder``, in the order of their names, parsed once into the parquet folder ``typed``.

    Files are grouped by their header line, so that each group is one scan
    with a declared schema. A column that a file lacks is null there, columns
    without a place in the schema are left out; a file without any known
    column raises an error. Since quoted text can span lines, a file is read
    by one task: deliver large extracts as many files.
    """
    fs = HadoopFS(spark, folder)
    groups: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(n for n in fs.names(folder) if not n.startswith(("_", "."))):
        header = next(csv.reader([fs.first_line(f"{folder}/{name}").removeprefix("﻿")]), [])
        groups.setdefault(tuple(header), []).append(f"{folder}/{name}")
    if not groups:
        raise FileNotFoundError(f"no CSV files in {folder}")
    reduce(DataFrame.unionByName, [_read(spark, header, files) for header, files in groups.items()]).write.parquet(typed)
    rows = spark.read.parquet(typed)
    good = rows.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE)
    return CsvLines(good, rows.where(F.col(BAD_LINE).isNotNull()).select("src_file", F.col(BAD_LINE).alias("line")))


def _read(spark: SparkSession, header: tuple[str, ...], files: list[str]) -> DataFrame:
    if not set(header) & set(RAW_COLUMNS):
        raise ValueError(f"no column of the order lines in the header of {files[0]}")
    schema = StructType()
    for i, name in enumerate(header):
        known = name in RAW_COLUMNS and name not in schema.names
        schema = schema.add(name if known else f"_other_{i}", ORDER_LINES_RAW[name].dataType if known else StringType())
    reader = spark.read.schema(schema.add(BAD_LINE, StringType())).options(
        header=True, multiLine=True, lineSep="\n", escape='"', nullValue=_NO_TEXT, emptyValue="", columnNameOfCorruptRecord=BAD_LINE,
    )
    columns = [F.col(c) if c in header else F.lit(None).cast(ORDER_LINES_RAW[c].dataType).alias(c) for c in RAW_COLUMNS]
    # A file is read by one task from its start, so ids rise with the lines; their upper bits only number the tasks.
    row = F.monotonically_increasing_id() % F.lit(FILE_ROWS)
    return reader.csv(files).select(*columns, F.col("_metadata.file_path").alias("src_file"), row.alias("src_row"), BAD_LINE)
