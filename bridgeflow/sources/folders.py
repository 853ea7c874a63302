"""Directory listing, file moves and marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Container

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by a catalog."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._root, name))

    def entries(self) -> list[str]:
        """Return the sorted names of direct children; empty if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Return a file's contents, or an empty string if it is missing."""
        if not self.has(name):
            return ""
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file. New non-empty files appear atomically via a temp file rename."""
        if not text or self.has(name):
            self._put(name, text)
            return
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._put(temp_name, text)
        if not self._fs.rename(
            *(self._new_path(self._root, file) for file in (temp_name, name))
        ):
            raise OSError(f"could not write {name} in {self.path}")

    def _put(self, name: str, text: str) -> None:
        stream = self._fs.create(self._new_path(self._root, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_into(
        self, target: "Folder", staying: Container[str], prefix: str = ""
    ) -> None:
        """Move data files to the same relative paths in `target`, skipping paths in `staying`.

        A subdirectory missing from `target` is moved in a single rename. Existing files in
        `target` are never overwritten.
        """
        for name in self.child(prefix).entries():
            if name.startswith(("_", ".")) or (name := prefix + name) in staying:
                continue
            source, destination = (
                self._new_path(root, name) for root in (self._root, target._root)
            )
            if self._fs.isDirectory(destination):
                self.move_into(target, staying, f"{name}/")
            elif target.has(name) or not self._fs.rename(source, destination):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )


class TempDirectory(Folder):
    """A uniquely named directory. It is exclusively owned, so it is the only deletable `Folder`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/bridgeflow-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
