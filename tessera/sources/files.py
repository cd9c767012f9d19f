"""File sources and sinks: CSV, Parquet, timestamped snapshots and landing ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.tables import saved_table


#: Timestamps in files keep all digits.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    skip_bad_lines: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Header CSV with doubled quotes and multi-line cells.

    An explicit schema avoids an inference pass over the data; malformed
    lines are dropped when ``skip_bad_lines`` is set, otherwise kept with nulls.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "ISO-8859-1" if encoding.lower() in ("latin1", "latin-1") else encoding)
        .option("mode", "DROPMALFORMED" if skip_bad_lines else "PERMISSIVE")
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Header CSV with one record a line: typed intact records, and damaged ones as their text (column ``record``).

    A record is damaged if it has too few or too many fields, or one that its type can't hold.
    """
    corrupt = "_record"
    rows = (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("columnNameOfCorruptRecord", corrupt).schema(StructType([*schema.fields, StructField(corrupt, StringType())])).csv(path))
    # Spark doesn't parse the fields of a file that is asked for its damaged records only.
    rows = saved_table(spark, rows)
    return rows.where(F.col(corrupt).isNull()).drop(corrupt), rows.where(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("record"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV; fields with commas, quotes or newlines are quoted, quotes doubled."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("timestampFormat", MICROSECONDS + "XXX")
        .option("timestampNTZFormat", MICROSECONDS)
        .csv(path)
    )


def landing_prefix_range(df: DataFrame, key_col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose object key starts with a ``YYYY-MM-DD`` prefix in ``[first, last]``.

    Written as a string range on the key (``>= first`` and ``< day after last``)
    so Parquet row-group statistics and partition pruning can skip the rest.
    """
    lo = first.isoformat()
    hi = (last + dt.timedelta(days=1)).isoformat()
    return df.filter((F.col(key_col) >= F.lit(lo)) & (F.col(key_col) < F.lit(hi)))


def run_stamp(run_ts: str | dt.datetime | None) -> str:
    """Normalise a run timestamp to ``YYYYMMDDTHHMMSS``; None means now (UTC)."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(run_ts, dt.datetime):
        return run_ts.strftime("%Y%m%dT%H%M%S")
    return str(run_ts).replace("-", "").replace(":", "").replace(" ", "T")


def write_snapshot(df: DataFrame, root: str, run_ts: str, fmt: str = "parquet") -> None:
    """Publish ``df`` under ``root/run_ts=<stamp>``; a rerun replaces only that partition."""
    (
        df.withColumn("run_ts", F.lit(run_ts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_ts")
        .format(fmt)
        .save(root)
    )


def read_snapshot(spark: SparkSession, root: str, run_ts: str | None = None) -> DataFrame:
    """Read one published run, or the newest one when ``run_ts`` is None.

    Fails when the folder holds no snapshot.  Only the chosen partition is read
    (the ``run_ts`` filter prunes the others).
    """
    all_runs = spark.read.parquet(root)
    if run_ts is None:
        newest = all_runs.select(F.max("run_ts").alias("m")).first()
        if newest is None or newest["m"] is None:
            raise FileNotFoundError(f"no snapshot under {root}")
        run_ts = newest["m"]
    return all_runs.filter(F.col("run_ts") == F.lit(run_ts)).drop("run_ts")
