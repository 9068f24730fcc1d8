"""Reading landed tables with explicit schemas, and writing results.

Parquet is read straight into the declared schema, so Spark prunes columns
and pushes filters into the scan. CSV is read as text and converted with
`try_cast`, so an unparseable number or date becomes NULL instead of failing
the whole job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormpanel.sources.schemas import RAW_TABLES, REQUIRED


class MissingColumnError(ValueError):
    """A landed table lacks a column the job needs."""


def _check_columns(found: Iterable[str], schema: T.StructType, required: Sequence[str], where: str) -> None:
    present = {c.strip() for c in found}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{where}: missing required column(s) {missing}; found {sorted(present)}")
    unknown = [c for c in required if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"{where}: required column(s) {unknown} are not in the declared schema")


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType,
                         required: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet with an explicit schema after checking the file has the required columns.

    The column check reads only the footer. Optional columns absent from the
    file come back as NULL, as the schema declares them nullable.
    """
    required = list(schema.fieldNames()) if required is None else list(required)
    found = spark.read.parquet(path).columns
    _check_columns(found, schema, required, path)
    return spark.read.schema(schema).parquet(path)


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to the schema's types; bad values become NULL.

    Timestamps may be given where a date is declared: they are cut to the day.
    Numeric NaN is turned into NULL so that later comparisons treat it as
    missing rather than as larger than every number.
    """
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        dt = field.dataType
        if isinstance(dt, T.DateType):
            c = F.to_date(F.try_to_timestamp(F.trim(c.cast("string"))))
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            c = F.try_to_timestamp(F.trim(c.cast("string"))).cast(dt)
        elif isinstance(dt, (T.DoubleType, T.FloatType)):
            c = F.trim(c.cast("string")).try_cast(dt)
            c = F.nanvl(c, F.lit(None).cast(dt))
        elif isinstance(dt, (T.LongType, T.IntegerType)):
            c = F.trim(c.cast("string")).try_cast("double").try_cast(dt)
        elif isinstance(dt, T.StringType):
            c = c.cast("string")
        else:
            c = c.cast(dt)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def standardize(df: DataFrame, aliases: dict[str, Sequence[str]], required: Sequence[str] = ()) -> DataFrame:
    """Rename columns to canonical names using case-insensitive aliases.

    Headers are trimmed first. For each canonical name the first alias found
    wins; absent optional columns become NULL and absent required ones fail.
    """
    lookup = {c.strip().lower(): c for c in df.columns}
    out: list[Column] = []
    for canonical, candidates in aliases.items():
        hit = next((lookup[a.strip().lower()] for a in [canonical, *candidates] if a.strip().lower() in lookup), None)
        if hit is None:
            if canonical in required:
                raise MissingColumnError(f"no column for {canonical!r} among {list(candidates)}; found {df.columns}")
            out.append(F.lit(None).alias(canonical))
        else:
            out.append(F.col(f"`{hit}`").alias(canonical))
    return df.select(*out)


def read_table(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
               required: Sequence[str] | None = None) -> DataFrame:
    """Scan the first path that exists, as Parquet or as CSV with a header.

    CSV columns are matched by header name and coerced to the schema's types.
    Raises FileNotFoundError when none of the paths exists.
    """
    required = list(schema.fieldNames()) if required is None else list(required)
    for path in paths:
        if not os.path.exists(path) and "://" not in path:
            continue
        if path.rstrip("/").endswith(".csv") or (os.path.isdir(path) and any(
                n.endswith(".csv") for n in os.listdir(path))):
            raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
            raw = raw.toDF(*[c.strip() for c in raw.columns])
            _check_columns(raw.columns, schema, required, path)
            return coerce_types(raw, schema)
        return read_parquet_checked(spark, path, schema, required)
    raise FileNotFoundError(f"none of the candidate paths exists: {list(paths)}")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed raw table `<data_dir>/<name>.parquet` with its declared schema."""
    schema = RAW_TABLES[name]
    return read_parquet_checked(spark, os.path.join(data_dir, f"{name}.parquet"), schema, REQUIRED[name])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write a DataFrame as Parquet or CSV (with header), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def write_split(df: DataFrame, path: str, date_col: str, split_at: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the whole table plus `train_` (before `split_at`) and `valid_` (from it) copies."""
    d = F.col(date_col)
    base = os.path.basename(path.rstrip("/"))
    parent = os.path.dirname(path.rstrip("/"))
    out = {
        "merged": write_table(df, path, fmt),
        "train": write_table(df.filter(d < F.lit(split_at).cast("date")), os.path.join(parent, f"train_{base}"), fmt),
        "valid": write_table(df.filter(d >= F.lit(split_at).cast("date")), os.path.join(parent, f"valid_{base}"), fmt),
    }
    return out
