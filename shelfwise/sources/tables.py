"""Reading and writing the library's tables.

A *table folder* holds one Parquet file or directory per table, named
``<table>.parquet``.  Readers always apply the declared schema so that column
pruning and predicate pushdown reach the Parquet scan, and a file whose columns
drift from the declaration fails before any work starts.
"""

from __future__ import annotations

import uuid
import weakref
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def declared_schema(table: str) -> T.StructType:
    return SCHEMAS[table]


def check_file_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type.

    Every part file counts, also an empty one.  Only footers are read, several
    files at a time.  Extra columns are allowed; they are dropped by ``conform``.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for file, stored in zip(files, pool.map(spark.read.parquet, files)):
            _check_columns(file, stored, schema)


def _check_columns(path: str, stored: DataFrame, schema: T.StructType) -> None:
    found = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give a DataFrame exactly the declared columns of ``table``, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in declared_schema(table).fields])


def read_table(spark: SparkSession, location: str, table: str,
               columns: list[str] | None = None, validate: bool = False) -> DataFrame:
    """Read ``table`` from a table folder with its declared schema.

    With ``validate`` the file's own schema is checked first (footers only).
    ``columns`` narrows the projection; Catalyst prunes the scan either way.
    """
    path = table_path(location, table)
    schema = declared_schema(table)
    if validate:
        check_file_schema(spark, path, schema)
    if "fine_amount" in schema.fieldNames():
        schema = _with_stored_fines(spark, path, schema)
    # Folder partition columns are appended even to a declared schema; keep
    # exactly the declared columns so every reader sees the same shape.
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return df.select(*columns) if columns else df


def _with_stored_fines(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """``schema`` with the stored type of fines where it is wider: recomputed fines
    of very late returns do not fit the raw export's type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}.get("fine_amount")
    wider = isinstance(stored, T.DecimalType) and stored.precision > schema["fine_amount"].dataType.precision
    return T.StructType([T.StructField(f.name, stored if wider and f.name == "fine_amount" else f.dataType, f.nullable)
                         for f in schema.fields])


def read_tables(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, location, t) for t in tables]


def write_table(df: DataFrame, location: str, table: str, mode: str = "overwrite") -> str:
    """Write ``df`` as ``<location>/<table>.parquet`` and return the path."""
    path = table_path(location, table)
    df.write.mode(mode).parquet(path)
    return path


def read_written(spark: SparkSession, location: str, table: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read back a table this library wrote (its schema is in the files)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(location, table))


def load_rows(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Rows given positionally in declared column order, with dates, times and
    money as text ('2025-06-01', '12.50') or as Python values, as a DataFrame
    of ``table``'s declared schema.

    Meant for seed rows and corrections typed by hand; bulk data is read from
    files.  A value that does not convert to its declared type fails the load
    instead of silently becoming NULL.
    """
    schema = declared_schema(table)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.createDataFrame(
        [tuple(None if v is None else str(v) for v in row) for row in rows], text)
    typed = raw.select(*[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields],
                       *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    bad = [F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull() for f in schema.fields]
    if not typed.filter(reduce(lambda a, b: a | b, bad)).isEmpty():
        raise ValueError(f"rows for {table} hold values that do not convert to their declared types")
    return typed.select(*schema.fieldNames())


def create_like(df: DataFrame, location: str, table: str) -> str:
    """Create an empty table with the shape of ``df`` unless one already exists."""
    path = table_path(location, table)
    df.limit(0).write.mode("ignore").parquet(path)
    return path


def append(df: DataFrame, location: str, table: str) -> str:
    """Append a query result to a table (INSERT ... SELECT)."""
    return write_table(df, location, table, mode="append")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output data.

    It is the session's checkpoint directory, which on a cluster is a shared
    file system.  ``shelfwise.output.dir`` overrides it.
    """
    configured = spark.conf.get("shelfwise.output.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint is None:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint:
            spark.sparkContext.setCheckpointDir(checkpoint)
    if not checkpoint:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or shelfwise.output.dir)")
    return checkpoint.rstrip("/")


def new_output_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: outputs never overwrite inputs."""
    return f"{shared_folder(spark)}/shelfwise-runs/{job}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder for intermediate tables, in the cluster's shared folder.

    It is deleted when the driver's JVM ends.
    """
    folder = new_output_location(spark, job)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


#: Folders of the tables that ``materialise`` wrote in this process.
_MATERIALISED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a shared Parquet table and go on from that table.

    Later steps then survive lost executors without repeating what came before.
    The table goes when it is given to ``release``, or when the driver's JVM ends.
    """
    folder = scratch_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _MATERIALISED[table] = folder
    return table


def release(table: DataFrame) -> None:
    """Delete a table written by ``materialise`` once nothing will read it again."""
    folder = _MATERIALISED.pop(table, None)
    if folder:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
