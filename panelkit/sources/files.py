"""File metadata helpers built on the Hadoop FileSystem API, for local, HDFS and cloud paths."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that the catalog and readers resolve it identically."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{output_dir}/{SUCCESS_MARKER}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first non-empty line of a UTF-8 file, compressed or not, or of a directory's first data file."""
    fs, hadoop_path = locate(spark, path)
    if fs.isDirectory(hadoop_path):
        part_files = fs.globStatus(locate(spark, f"{path}/[^_.]*")[1])
        hadoop_path = part_files[0].getPath() if part_files else None
    if hadoop_path is None or not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No data file at {path}")
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    stream = fs.open(hadoop_path)
    if (codec := codec_factory.getCodec(hadoop_path)) is not None:
        stream = codec.createInputStream(stream)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        return next((line for line in iter(reader.readLine, None) if line), "")
    finally:
        reader.close()
