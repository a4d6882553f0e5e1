"""File utilities for any storage that Spark can access, built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

# Prefixes of Spark's part files, markers and staging directories, after any leading `.` or `_`.
_SPARK_OUTPUT_PREFIXES = ("part-", "SUCCESS", "temporary", "spark-staging", "magic")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file, rather than a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches a file, or a directory with non-hidden entries."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return any(
        status.isFile() or list_directory(spark, status.getPath().toString())
        for status in matches
    )


def list_directory(spark: SparkSession, path: str, hidden: bool = False) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if the path is not a directory.

    Names starting with `_` or `.` are included only if `hidden` is set.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path contains anything other than previous Spark output.

    Spark's overwrite mode would delete the path regardless of its contents.
    """
    names = (name.lstrip("._") for name in list_directory(spark, path, hidden=True))
    if is_file(spark, path) or not all(
        name.startswith(_SPARK_OUTPUT_PREFIXES) for name in names
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
