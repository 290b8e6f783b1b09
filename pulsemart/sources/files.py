"""Small files and folder lists on the file system of a Spark path, through Hadoop's own interface."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder that Spark can reach, on whatever file system its path names."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.path = path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, below: str = "") -> list[str]:
        """Names of the files and folders in this folder; none if it is missing."""
        at = self._at(below)
        if not self._fs.exists(at):
            return []
        return sorted(x.getPath().getName() for x in self._fs.listStatus(at))

    def text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str, draft: str) -> None:
        """Write a file under a draft name and then give it its own, which must be free.

        Readers see the whole file or none.
        """
        stream = self._fs.create(self._at(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._at(name)) or not self._fs.rename(self._at(draft), self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
