"""Tables and files that the stages of a job leave for each other in its run folder.

Run folders lie in the shared folder of the cluster (``spark.checkpoint.dir``),
so every executor can read what another one wrote, also after one is lost.
Files are written under a temporary name and then renamed: a repeated or
speculative task replaces a file by an equal one and never leaves half a file.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table of the run folder and return the written table."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A file of the run folder that gets its name once it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, f"{path}/{name}")


def read_file(folder: str, name: str):
    """An open file of the run folder."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")


def mapped(folder: str, name: str, dtype) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is a mounted one, else read."""
    store, path = fs.FileSystem.from_uri(folder)
    if not store.get_file_info(f"{path}/{name}").size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)
