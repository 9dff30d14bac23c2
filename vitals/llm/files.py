"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents. PyArrow reads credentials from the executor environment.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
    "gs": "gs",
    **dict.fromkeys(("abfs", "wasb"), "abfs"),
    **dict.fromkeys(("abfss", "wasbs"), "abfss"),
}


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the equivalent PyArrow URI.

    Raises:
        ValueError: If the scheme has no corresponding PyArrow filesystem.
    """
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {hadoop_uri}; use one of the schemes {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest.replace('.blob.', '.dfs.', 1) if scheme.startswith('wasb') else rest}"


def resolve_folder_uri(spark: SparkSession, folder: str, fresh: bool = False) -> str:
    """Resolve a Spark folder path, including mounts, to a fully qualified PyArrow URI that any task can open.

    If `fresh` is set, the folder must not already exist, which prevents mixing files from different runs.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fresh and fs.exists(path):
        raise FileExistsError(folder)
    ancestor = fs.makeQualified(path)
    missing_segments = []
    while not fs.exists(ancestor):
        ancestor, missing_segments = ancestor.getParent(), [
            quote(ancestor.getName()),
            *missing_segments,
        ]
    return to_arrow_uri(
        "/".join(
            [
                fs.resolvePath(ancestor).toUri().toASCIIString().rstrip("/"),
                *missing_segments,
            ]
        )
    )


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
