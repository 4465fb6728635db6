"""Helpers for running Python code inside Spark tasks."""

import io
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import quote
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trialhouse.scratch import new_scratch_path
from trialhouse.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

_LIBRARY_ARCHIVE_NAME = "trialhouse-library.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create_file(_LIBRARY_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(folder.child(_LIBRARY_ARCHIVE_NAME))


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Run ``mapInArrow`` with a function defined in this library.

    A task holds several copies of each batch outside the JVM heap, where Spark cannot spill them,
    so this sets a session-wide byte limit on Arrow batches unless one is already configured.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return rows.mapInArrow(step, schema)


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. A larger item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
            )
        )
        stop = max(start + 1, min(max_stop, start + (max_items or max_stop)))
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int, max_items: int | None = None
) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the texts' byte lengths to bound working memory."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_items
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return 0-based positions within consecutive groups: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to an Arrow filesystem and path for range reads."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(uri_path)}")


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its full path. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.last_name("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    filesystem, dir_path = resolve_filesystem(folder.path)
    filesystem.create_dir(dir_path)
    return folder.path
