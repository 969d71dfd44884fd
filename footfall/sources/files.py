"""Helpers for small files, such as reports and manifests, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # The default local file system writes checksum files, which cannot be renamed atomically with the data.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which resolves the same way in every process."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    hadoop_path = resolve_hadoop_path(spark, path)[1]
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write to a hidden temporary file next to ``path`` and rename it, so readers never see a partial write.

    Creates missing parent directories. Raises ``FileExistsError`` if ``path`` exists and cannot be replaced.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    temp_hadoop_path = resolve_hadoop_path(spark, temp_path)[1]
    stream = fs.create(temp_hadoop_path, False)
    try:
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename(spark, temp_path, path, replace=replace)
    except Exception:
        fs.delete(temp_hadoop_path, False)
        raise


def rename(
    spark: SparkSession, source: str, target: str, *, replace: bool = False
) -> None:
    """Atomically rename a file or directory. ``replace`` can overwrite a file but not a directory."""
    fs, source_path = resolve_hadoop_path(spark, source)
    target_path = resolve_hadoop_path(spark, target)[1]
    if fs.exists(target_path) and not (replace and fs.isFile(target_path)):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if fs.rename(source_path, target_path):
        return
    if not replace:
        raise OSError(f"could not rename {source} to {target}")
    # Distributed file systems only support rename with overwrite through FileContext.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, target_path, options
    )
