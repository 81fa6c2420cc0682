"""Small files on shared storage: names in a folder, and texts that appear whole
or not at all.  Works on whatever file system Spark reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """Files below ``root``, named by their path from there."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark._jvm
        self.root = root
        self.system = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))

    def names(self, folder: str) -> list[str]:
        """What lies in ``folder``, hidden files left out; nothing if it does not exist."""
        path = self.path(folder)
        if not self.system.exists(path):
            return []
        found = [entry.getPath().getName() for entry in self.system.listStatus(path)]
        return sorted(name for name in found if name[0] not in "._")

    def size(self, name: str) -> int:
        """Bytes in a file or in all files of a folder; 0 if it does not exist."""
        path = self.path(name)
        return self.system.getContentSummary(path).getLength() if self.system.exists(path) else 0

    def read(self, name: str) -> str:
        stream = self.system.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def put(self, name: str, text: str) -> None:
        """Write a file that readers see only once it is complete."""
        path = self.path(name)
        hidden = self.jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self.system.create(hidden)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self.system.rename(hidden, path):
            raise FileExistsError(f"{path} was written by another job meanwhile")

    def delete(self, name: str) -> None:
        self.system.delete(self.path(name), True)
