"""Basic folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at())

    def make_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._files.exists(self._at()):
            raise FileExistsError(self.path)
        self.make()
        self._files.deleteOnExit(self._at())

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._files.makeQualified(self._at()).toString()

    def resolved_uri(self) -> str:
        """Return the percent-encoded URI after mount table resolution. The folder must exist."""
        return self._files.resolvePath(self._at()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._at()):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._at())
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it atomically with `publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a small new file atomically, so readers never see partial content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry into `target`, failing if the destination already exists."""
        destination = target._at(new_name)
        if self._files.exists(destination) or not self._files.rename(
            self._at(name), destination
        ):
            raise FileExistsError(f"{target.path}/{new_name}")
