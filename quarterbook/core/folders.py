"""Directory listing and small manifest file I/O on any Hadoop file system configured for Spark."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self.file_system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self.file_system.makeQualified(hadoop_path).toString()

    def location(self, name: str = ""):
        """Return the Hadoop ``Path`` of the directory or of an entry in it."""
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self.file_system.exists(self.location(name))

    def is_file(self) -> bool:
        return self.file_system.isFile(self.location())

    def names(self, subdir: str = "") -> list[str]:
        """List entry names non-recursively, or return an empty list if the directory does not exist."""
        if not self.exists(subdir):
            return []
        statuses = self.file_system.listStatus(self.location(subdir))
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self.file_system.createNewFile(self.location(name))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.location(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self.location(f"{name}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self.location(name)):
            raise OSError(f"Could not create {self.path}/{name}")
