"""Directory operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory path and its Hadoop file system."""

    def __init__(
        self, spark: SparkSession, path: str, hadoop_conf: object | None = None
    ):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._settings = (
            hadoop_conf or spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._files = self._location.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self._spark, f"{self.path}/{name}", self._settings)

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> HadoopDirectory:
        if not self.exists():
            self._files.mkdirs(self._location)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the entry names that start with ``prefix``, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return [name for name in names if name.startswith(prefix)]

    def read(self, name: str) -> bytes | None:
        """Read a small file in the directory, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or replace a small file by writing a hidden temporary file and renaming it."""
        temp_file = self / f"_{name}.draft"
        target = self / name
        stream = self._files.create(temp_file._location, True)
        stream.write(content)
        stream.close()
        if not target.exists():
            temp_file.move_to(target)
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._files.getUri(), self._settings).rename(
            temp_file._location, target._location, rename_options
        )

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def move_to(self, target: HadoopDirectory) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")
