"""Utilities for Hadoop-compatible file systems and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_WORKING_FOLDER = f"coachtally-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted child names starting with `prefix`, or `[]` if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a commit marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it is missing or was never finished."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() == 0:
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Where it is unset, a local session gets a temporary folder. A cluster gets an error, because
    its executors would not see a folder of this machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coachtally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this process's scratch folder, which is deleted on exit."""
    scratch_root = f"{checkpoint_root(spark).rstrip('/')}/{_WORKING_FOLDER}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_root}/{purpose}-{uuid.uuid4().hex[:12]}"


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Reserve a path for an output, and return it.

    A hidden metadata folder next to the path records the claim. Reruns may overwrite a claimed
    path. An unclaimed, non-empty path raises `FileExistsError` to protect unrelated data.
    """
    marker = _metadata_path(spark, path)
    if not exists(spark, marker):
        if list_child_names(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier output, and will not be replaced"
            )
        make_folder(spark, marker)
    return path


def claim_and_archive_path(spark: SparkSession, path: str) -> str:
    """Reserve a path with `claim_output_path` and archive any existing output.

    Nothing is deleted. The previous output moves to the hidden metadata folder, where it remains
    recoverable until the storage retention policy removes it.
    """
    if exists(spark, claim_output_path(spark, path)):
        move(
            spark,
            path,
            f"{_metadata_path(spark, path)}/{uuid.uuid4().hex[:12]}-replaced",
        )
    return path


def _metadata_path(spark: SparkSession, path: str) -> str:
    _, hadoop_path = _get_fs_and_path(spark, path)
    return f"{hadoop_path.getParent().toString()}/.coachtally/{hadoop_path.getName()}"


def write_and_swap(
    spark: SparkSession, path: str, marker: str, write_fn: Callable[[str], str]
) -> None:
    """Write to a staging folder, then move it to `path` once the write succeeds.

    `write_fn` writes to the given folder and returns the text of the `marker` file. Readers must
    treat a path without the marker as incomplete. A failed write leaves the previous output intact.
    """
    staging_path = f"{_metadata_path(spark, claim_output_path(spark, path))}/{uuid.uuid4().hex[:12]}-new"
    marker_text = write_fn(staging_path)
    # Folder moves are not atomic on object stores, so clear the marker first and write it last.
    if exists(spark, f"{path}/{marker}"):
        write_text_file(spark, f"{path}/{marker}", "")
    move(spark, staging_path, claim_and_archive_path(spark, path))
    write_text_file(spark, f"{path}/{marker}", marker_text)


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet, replacing any previous run's output, and read it back."""
    spark = table.sparkSession

    def write(folder: str) -> str:
        writer = table.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder)
        return ""

    if exists(spark, claim_output_path(spark, path)):
        write_and_swap(spark, path, "_SUCCESS", write)
    else:
        write(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to scratch storage and read it back.

    The result is computed only once and survives executor loss.
    """
    path = scratch_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_with_metrics(
    table: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a table and return it with the named aggregate metrics computed over it."""
    materialized = materialize(table, purpose)
    (summary,) = materialized.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return materialized, summary.asDict()


def output_folder(spark: SparkSession, output: str | PathLike | None) -> str:
    """Return the job's output folder, or a scratch folder for a dry run if `output` is None."""
    if output is None:
        return scratch_folder(spark, "trial")
    folder = fspath(output).rstrip("/")
    if not folder:
        raise ValueError(
            "the output folder must not be empty or the root of the file system"
        )
    return folder
