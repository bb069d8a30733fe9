"""Files on whatever filesystem the session can reach, through Hadoop's client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The filesystem that holds ``path``, and the path as Hadoop sees it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none when it is absent."""
    fs, hadoop_path = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, from one call however many there are."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.spark.deploy.SparkHadoopUtil.get().globPath(jvm.org.apache.hadoop.fs.Path(pattern)).mkString("\n")
    return found.split("\n") if found else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's folder. A target that exists is an earlier, finished copy."""
    fs, old = file_system(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new) and not fs.exists(new):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, file = file_system(spark, path)
    out = fs.create(file, True)
    out.write(text.encode())
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A whole file, for small ones."""
    fs, file = file_system(spark, path)
    stream = fs.open(file)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
