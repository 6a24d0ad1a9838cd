"""Small file operations through Hadoop's FileSystem, so they work on any storage Spark reads."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Metadata operations on the file system that holds ``root``.

    Only the commit log is read and written through this class; table data is always written
    and read by Spark tasks.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root_path = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root_path.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def qualify(self, p: str) -> str:
        return self._fs.makeQualified(self.path(p)).toString()

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def is_file(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self.path(p)).isFile())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> bool:
        """Write ``text`` to a new file at ``p``; False if ``p`` already exists.

        The text goes to a hidden temporary file first and is renamed into place, so a reader
        never sees a half-written file. Every writer has a temporary file of its own, and the
        rename refuses to replace a file that another one has published.
        """
        target = self.path(p)
        if self._fs.exists(target):
            return False
        tmp = self.path(f"{target.getParent().toString()}/.{target.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        no_options = self._gateway.new_array(getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
        try:
            files.rename(tmp, target, no_options)
        except Py4JJavaError as error:
            self._fs.delete(tmp, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def delete_own(self, p: str) -> None:
        """Remove a folder this process created in the same run (an unpublished segment)."""
        self._fs.delete(self.path(p), True)
