"""Folder operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A file system path accessible to every executor in the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._file_system.isFile(self._handle)

    def holds_files(self) -> bool:
        """Return whether any file exists at or under this path."""
        return (
            self.exists() and self._file_system.listFiles(self._handle, True).hasNext()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """List the names of the direct children."""
        return [
            child.getPath().getName()
            for child in self._file_system.listStatus(self._handle)
        ]

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._handle)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._handle.getParent())
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on temporary folders that the caller created in this run."""
        self._file_system.delete(self._handle, True)
