"""Whole files as bytes: listed by Spark and copied by its tasks, never through the driver.

Paths are those of folders that all executors share; any filesystem that Arrow
can open will do.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from ..session import local_path

BLOCK_BYTES = 4 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in local_path(path) else (fs.LocalFileSystem(), local_path(path))


def open_file(path: str) -> pa.NativeFile:
    """A file that can be read from any byte on."""
    system, path = _opened(path)
    return system.open_input_file(path)


@contextmanager
def replacing(path: str, compression: str | None = None) -> Iterator[pa.NativeFile]:
    """A stream to write ``path`` with; the file appears whole at the end, or not at all.

    A task that is tried again, or runs twice, therefore leaves one good file.
    """
    system, path = _opened(path)
    folder, name = posixpath.split(path)
    system.create_dir(folder)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=compression) as out:
        yield out
    system.move(part, path)


def copy_files(files: DataFrame, compression: str | None = None) -> int:
    """Copy each row's ``source`` file to its ``target`` path, byte for byte or compressed; the number copied."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, target in zip(batch["source"], batch["target"]):
                system, path = _opened(source)
                with system.open_input_stream(path, compression=None) as data, replacing(target, compression) as out:
                    shutil.copyfileobj(data, out, BLOCK_BYTES)
            yield batch[["target"]]

    # one file is one unit of work, so files are spread evenly over the tasks
    spread = files.select("source", "target").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(copy, "target string").count()
