"""Session-level helpers: the shared checkpoint folder and the Hadoop file system.

Intermediate results that must survive the loss of an executor are written
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    ``local`` session without one gets a fresh temporary folder, registered as
    its checkpoint folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="dimhistory-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def checkpoint(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint folder for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class FileSystem:
    """The Hadoop file system of a path: exists, rename, delete, list.

    Renames are atomic on HDFS and local disks; on object stores they are
    copies, so callers keep a complete copy somewhere at every step.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def mounted(self, path: str) -> str | None:
        """The path under which programs open it directly, or None outside mounted folders."""
        return str(self._p(path).toUri().getPath()) if self._fs.getUri().getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._p(pattern))
        return sorted(str(s.getPath().toString()) for s in (found or []))

    def list_files(self, path: str) -> list[str]:
        return sorted(
            str(s.getPath().toString()) for s in self._fs.listStatus(self._p(path)) if s.isFile()
        )

    def first_line(self, path: str) -> str:
        """First line of a file, or of the first part file of a folder (header lines)."""
        p = self._p(path)
        if self._fs.getFileStatus(p).isDirectory():
            parts = [f for f in self.list_files(path) if not f.rsplit("/", 1)[-1].startswith((".", "_"))]
            if not parts:
                raise FileNotFoundError(f"no data file in {path}")
            p = self._p(parts[0])
        stream = self._fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return "" if line is None else line.lstrip("\ufeff")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
