"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory at ``path``, which may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        statuses = self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def write(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write ``df`` as Parquet to a new subdirectory, creating ``SUCCESS_MARKER`` last."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{name}", partitionBy=list(partition_by) or None)

    def move(self, name: str, new_name: str) -> None:
        self._files.mkdirs(self._at(new_name).getParent())
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
