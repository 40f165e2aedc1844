"""File system operations that DataFrame readers and writers do not provide."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def subfolders_with(spark: SparkSession, folder: str, file_name: str) -> list[str]:
    """Return the names of direct subfolders that contain ``file_name``, using a single glob."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, pattern = resolve_path(spark, f"{escaped_folder}/*/{file_name}")
    # Fetch one string to avoid a JVM call per match; matches accumulate as a stream runs.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(pattern))
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return re.findall(rf"([^/]+)/{re.escape(file_name)}[,}}]", listing)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short hash of the files' paths, sizes and modification times."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    return listing.agg(F.hex(xxhash64(bit_xor(file_hash)))).first()[0]
