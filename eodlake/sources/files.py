"""Hadoop FileSystem helpers for directory listings and marker files. None of them delete data."""

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` directories directly under ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_child_names(spark, folder)
        if name.startswith(prefix)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move the file or directory ``source`` to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
