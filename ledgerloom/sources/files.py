"""Basic file operations on any Hadoop file system accessible to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. ``str`` returns the fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().toString()
            for entry in self._files.listStatus(self._path)
            if entry.isDirectory()
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: "Location") -> bool:
        """Rename this path to ``target`` unless the target exists. Return whether it was renamed."""
        if not target.exists() and self._files.rename(self._path, target._path):
            return True
        if not target.exists():
            raise OSError(f"cannot rename {self} to {target}")
        return False


class ManagedFolder(Location):
    """A new, randomly named directory under ``parent``. The library only deletes paths within these directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid4().hex}")

    def remove(self, path: str | None = None) -> None:
        """Recursively delete this directory, or only ``path``, which must be inside it."""
        target = Location(self._spark, path) if path else self
        if not f"{target}/".startswith(f"{self}/"):
            raise ValueError(f"{target} does not lie in {self}")
        self._files.delete(target._path, True)
        self._files.cancelDeleteOnExit(target._path)


class TemporaryFolder(ManagedFolder):
    """A managed directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "ledgerloom-work-")
        self.create_folder()
        self._files.deleteOnExit(self._path)
