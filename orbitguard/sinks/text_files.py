"""Many ordered text files, such as a run's logs and batch audit files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPECIAL = re.compile(r'[\x01-\x1f\x7f"#%\'*/:=?\\{\[\]^]')


def _folder_name(key: str, value) -> str:
    """The folder of one key's value, in the form that Spark reads back as a partition column."""
    text = "" if value is None else str(value)
    return f"{key}={_SPECIAL.sub(lambda c: f'%{ord(c[0]):02X}', text) or '__HIVE_DEFAULT_PARTITION__'}"


def write_text_files(lines: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """Write ``line`` as one text file for each combination of ``keys``, in the order of ``order``.

    The files lie under ``path/key=value/...`` and replace what ``path`` held.
    Each task writes its files straight to their place, under another name
    until they are complete.  A partitioned write by Spark does many more file
    operations for each file, which matters with a file for every thousand
    readings.
    """
    spark = lines.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri().toString()
    nothing = lines.select(*keys, "line").limit(0)
    unmarked = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    nothing.write.mode("overwrite").option(unmarked, "false").partitionBy(*keys).text(path)
    rows = lines.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, F.col("line").cast("binary"))
    rows.mapInArrow(_writer(folder, keys), "files long").agg(F.sum("files")).collect()
    nothing.write.mode("append").partitionBy(*keys).text(path)  # marks the files as complete


def _writer(folder: str, keys: list[str]) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        files = 0
        for values, own in groupby(rows, key=lambda row: row[:-1]):
            place = "/".join([root, *map(_folder_name, keys, values)])
            store.create_dir(place, recursive=True)
            part = f"{place}/.{uuid.uuid4().hex}"
            missing = "".join(str(int(value is None)) for value in values)  # null and empty values share a folder
            with store.open_output_stream(part, compression=None) as out:
                while some := list(islice(own, 10_000)):
                    out.write(b"".join((row[-1] or b"") + b"\n" for row in some))
            store.move(part, f"{place}/part-{missing}.txt")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write
