"""Feeds as folders of header CSV files (the published exchange format).

Reading binds columns by header name, never by position: a file may order its
columns freely, lack some, or carry extra ones. Values are read as text and
only declared numeric columns are cast, so ids such as ``001``, ``NA`` and
``null`` stay text and empty fields become null.

Writing produces, per table, a folder ``<table>.txt`` of CSV part files, each
with the header line: every field quoted, inner quotes doubled, blanks and
newlines kept, null as an empty quoted field. Every table is written by as
many tasks as its plan has partitions; no table is funnelled through one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import ParameterError
from ..feed import Feed
from ..schema import ROLES, SCHEMAS
from . import fs
from .csv_splits import read_records

log = logging.getLogger(__name__)

# Options shared by reading and writing, so that a written feed reads back as it was.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyyMMdd",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "quoteAll": "true", "lineSep": "\n"}


@dataclass(frozen=True)
class FeedFolder:
    """Files of a feed folder sorted into known roles and ignored names."""

    paths: dict[str, str]
    ignored: list[str]


def scan_feed_folder(spark: SparkSession, folder: str) -> FeedFolder:
    """Give each ``<role>.txt`` entry its role by exact base name; list the rest as ignored."""
    paths: dict[str, str] = {}
    ignored: list[str] = []
    for name in fs.list_names(spark, folder):
        if name.startswith((".", "_")):
            continue
        # a feed of a written collection has its tables in folders file=<role>.txt
        stem = name.removeprefix("file=")[:-4] if name.endswith(".txt") else None
        if stem in ROLES:
            paths[stem] = fs.join(folder, name)
        else:
            ignored.append(name)
    for name in ignored:
        log.warning("ignoring %s: not a table of a feed", name)
    return FeedFolder(paths, ignored)


def _typed(raw: Column, dtype: T.DataType, label: str, lenient: bool) -> Column:
    """Cast one text column to its declared type.

    Integers accept ``1`` and ``1.0``; doubles that are not finite become null. A non-empty
    value that does not fit fails the job (naming the column) unless
    ``lenient``, which turns it into null instead.
    """
    if isinstance(dtype, T.StringType):
        return raw
    as_double = raw.try_cast("double")
    if isinstance(dtype, T.LongType):
        value = F.coalesce(
            raw.try_cast("long"),
            F.when(~F.isnan(as_double) & (as_double == F.floor(as_double)), as_double.try_cast("long")),
        )
        parsed = value.isNotNull()
    else:
        value = F.when(F.abs(as_double) < float("inf"), as_double)
        parsed = as_double.isNotNull()
    if lenient:
        return value
    return F.when(raw.isNull() | parsed, value).otherwise(
        F.raise_error(F.concat(F.lit(f"not a {dtype.simpleString()} in {label}: "), raw)).cast(dtype))


def read_table_csv(spark: SparkSession, path: str, role: str, multi_line: bool = True,
                   lenient: bool = False, null_texts: tuple[str, ...] = (), typed: bool = True) -> DataFrame:
    """Read one table file (or folder of parts) into its declared layout.

    With ``typed`` off, the table keeps the file's own columns in their order,
    every value as the text it is: the form in which a cut passes rows on.
    Otherwise declared columns come first in declared order (absent ones as nulls),
    undeclared extra columns follow as text. ``multi_line`` allows newlines
    inside quoted fields. Large files are then scanned for such newlines first
    and read by many tasks; turning it off for a file known to hold none saves
    that scan. ``null_texts`` (for
    example ``("NA", "null")``) are read as missing values; by default only
    empty fields are, and such texts are ordinary ids.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    names = [c.lstrip("\ufeff") for c in raw.columns]
    if multi_line and fs.largest_file(spark, path) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        records = read_records(spark, path, names, CSV_OPTIONS)
        raw = records if records is not None else spark.read.options(**CSV_OPTIONS).csv(path)
    raw = raw.toDF(*names)
    if null_texts:
        raw = raw.select([F.when(~F.col(f"`{n}`").isin(*null_texts), F.col(f"`{n}`")).alias(n) for n in names])
    if not typed:
        return raw
    schema = SCHEMAS[role]
    declared = set(schema.fieldNames())
    cols = []
    for field in schema.fields:
        if field.name in names:
            cols.append(_typed(F.col(f"`{field.name}`"), field.dataType, f"{role}.{field.name}", lenient)
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols += [F.col(f"`{n}`") for n in names if n not in declared]
    return raw.select(cols)


def read_feed_csv(spark: SparkSession, folder: str, multi_line: bool | dict[str, bool] = True,
                  lenient: bool = False, null_texts: tuple[str, ...] = (), typed: bool = True) -> Feed:
    """Open every known table of a CSV feed folder; unknown files are ignored (logged)."""
    found = scan_feed_folder(spark, folder)
    tables = {}
    for role, path in found.paths.items():
        ml = multi_line.get(role, True) if isinstance(multi_line, dict) else multi_line
        tables[role] = read_table_csv(spark, path, role, ml, lenient, null_texts, typed)
    return Feed(tables)


def without_nan(df: DataFrame) -> DataFrame:
    """Doubles: NaN is written as an empty field, like a missing value."""
    cols = [F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return df.select(cols)


def write_table_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                    metrics: tuple[Column, ...] = ()) -> dict[str, int]:
    """Write one table as CSV at ``path``, replacing what was there; return observed counts.

    ``rows`` (and any extra aggregate ``metrics``) are observed while writing,
    with no second pass over the data. ``partition_by`` writes one sub-folder
    per value, with rows of one value gathered so that it gets few files.
    """
    obs = Observation()
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    out = without_nan(df).observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.csv(path)
    return {k: int(v or 0) for k, v in obs.get.items()}


def check_output(spark: SparkSession, output: str, inputs: tuple[str, ...]) -> str:
    """Refuse an output folder that is one of the input folders; return it qualified."""
    target = fs.qualified(spark, output)
    for source in inputs:
        if source and fs.qualified(spark, source) == target:
            raise ParameterError(f"output folder {output!r} is the input folder")
    if fs.exists(spark, output):
        log.warning("output folder %s exists: its table folders written now are replaced", output)
    return target
