"""File utilities for any Hadoop-compatible file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return is_file(spark, f"{directory}/_SUCCESS")


def is_smaller_than(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether the files at ``path`` total less than ``n_bytes``. Listing stops once that size is reached."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while n_bytes > 0 and file_iterator.hasNext():
        n_bytes -= file_iterator.next().getLen()
    return n_bytes > 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write text to ``path``, which must not exist yet. A crash never leaves a partial file there."""
    parent = path.rpartition("/")[0]
    fs, temp_path = _get_fs_and_path(spark, f"{parent}/.draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not publish {path}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text``, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as job output that reruns may overwrite. Raise ``FileExistsError`` if it holds unmarked data."""
    parent, _, name = path.rpartition("/")
    marker_path = f"{parent}/.{name}.evenkeel"
    if not is_file(spark, marker_path):
        if list_dir(spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it will not be replaced."
            )
        write_text(spark, marker_path, "")
