r"""Writers for the history table, the quarantine and the CSV exports, and their read-backs.

CSV files are written so that they read back exactly with the declared schema: a null is an
``\N`` marker while an empty string is a quoted empty field, a text that looks like the marker gets
one more backslash, timestamps keep microseconds, and quotes are doubled so that commas,
quotes and newlines inside text survive.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentwatch.config import ship_code, stored
from rentwatch.sources.stores import open_store

NULL_MARKER = "\\N"
# Spark's folder name for a null or an empty partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Files with quoted line breaks are read whole by one task, so none may grow with the table.
ROWS_PER_FILE = 1_000_000
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    # Made anew for every file; the default of a million characters costs more than reading a small file.
    "inputBufferSize": "65536",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _each_text(df: DataFrame, but: list[str], change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType) and f.name not in but]
    return df.withColumns({c: change(F.col(c)) for c in texts})


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write headed CSV; with ``partition_by`` and dynamic overwrite only the written partitions change."""
    writer = _each_text(df, partition_by or [], _escaped).write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def _folder(names: list[str], values: tuple[str | None, ...]) -> str:
    """The folder of a partition, named as Spark names it."""
    special = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
    texts = [re.sub(special, lambda c: f"%{ord(c[0]):02X}", v) if v else NO_VALUE for v in values]
    return "/".join(f"{name}={text}" for name, text in zip(names, texts, strict=True))


def write_csv_folders(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write the folders that ``write_csv`` writes with dynamic overwrite, at a small cost for each folder.

    Spark's writer lets the driver put one folder after the other in place, which takes long for very many
    small folders. Here tasks write the files of new folders to a staging folder and, once all are written,
    tasks move them in place. Folders that exist already are replaced by Spark's writer, and so is everything
    on storage that Arrow does not open. The rows of a folder should lie in few partitions.
    """
    hadoop_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    place = file_system.makeQualified(hadoop_path).toString()
    staging = f".new-{uuid.uuid4().hex}"
    try:
        store, root = open_store(place)
        store.create_dir(f"{root}/{staging}", recursive=True)
    except (OSError, pa.ArrowException):
        write_csv(df, path, partition_by)
        return
    columns = [c for c in df.columns if c not in partition_by]
    header = ",".join(columns).encode() + b"\n"
    rows_per_file = ROWS_PER_FILE
    written = StructType([StructField(name, StringType()) for name in [*partition_by, "_file"]])

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str | None]]:
        store, root = open_store(place)
        task = f"{staging}/{uuid.uuid4().hex}"
        store.create_dir(f"{root}/{task}")
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        n_files = 0
        for values, of_folder in groupby(rows, key=lambda row: row[:-1]):
            folder = dict(zip(partition_by, values, strict=True))
            if store.get_file_info(f"{root}/{_folder(partition_by, values)}").type != FileType.NotFound:
                yield folder | {"_file": None}
                continue
            lines = (row[-1] for row in of_folder)
            for first in lines:
                file = f"{task}/{n_files}.csv"
                with store.open_output_stream(f"{root}/{file}", compression=None, buffer_size=1 << 16) as out:
                    out.write(header)
                    for line in chain([first], islice(lines, rows_per_file - 1)):
                        out.write(line + b"\n")
                n_files += 1
                yield folder | {"_file": file}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string()) for name in written.names])
        files = write_files(batches)
        while some := list(islice(files, 10_000)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    def move(files: Iterator[Row]) -> None:
        store, root = open_store(place)
        for *values, file in files:
            # A repeated task finds some files moved already.
            if store.get_file_info(f"{root}/{file}").type != FileType.NotFound:
                folder = f"{root}/{_folder(partition_by, values)}"
                store.create_dir(folder, recursive=True)
                store.move(f"{root}/{file}", f"{folder}/part-{file.removeprefix(staging + '/').replace('/', '-')}")

    ship_code()
    # Rows with a null and with an empty value share a folder.
    keys = {c: F.nullif(df[c].cast("string"), F.lit("")) for c in partition_by}
    line = F.to_csv(F.struct(*columns), CSV_OPTIONS).cast("binary")
    lines = _each_text(df.withColumns(keys), partition_by, _escaped).select(*partition_by, line.alias("_line"))
    try:
        files = stored(lines.sortWithinPartitions(*partition_by).mapInArrow(write, written), "csv_files")
        files.where("_file is not null").foreachPartition(move)
    finally:
        store.delete_dir(f"{root}/{staging}")
    held = files.where("_file is null")
    if not held.isEmpty():
        same = [key.eqNullSafe(held[c]) for c, key in keys.items()]
        write_csv(df.join(held, same, "left_semi"), path, partition_by)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its declared schema (no inference)."""
    return _each_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path), [], _unescaped)


def read_csv_folders(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Read the folders that :func:`write_csv_folders` writes; ``schema`` has the partition columns, too.

    Their values are taken from each file's path row by row. Spark's own discovery of partitions compares
    all folders on the driver, in a time that grows with the square of their number.
    """
    types = {f.name: f.dataType for f in schema if f.name in partition_by}
    in_files = StructType([f for f in schema if f.name not in types])
    files = spark.read.schema(in_files).options(**CSV_READ_OPTIONS, recursiveFileLookup="true").csv(path)

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The path is URL-encoded, and in it the folder's name has its own special characters encoded.
    folders = F.slice(F.split(F.col("_metadata.file_path"), "/"), -1 - len(partition_by), len(partition_by))
    values = {}
    for at, name in enumerate(partition_by):
        value = F.substring(decoded(folders[at]), F.lit(len(name) + 2), F.length(decoded(folders[at])))
        values[name] = F.when(value != NO_VALUE, decoded(value)).cast(types[name])
    return _each_text(files.withColumns(values), partition_by, _unescaped).select(*schema.names)
