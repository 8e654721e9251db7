"""Folder operations on the Hadoop file system that Spark resolves for a path."""

from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)

    @property
    def address(self) -> tuple[str, str]:
        """The file system URI (e.g. ``hdfs://namenode:8020/``) and path, as expected by `resolve_file_system`."""
        uri = self._path.toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", self.path

    @property
    def path(self) -> str:
        """The absolute path within the file system."""
        return self._path.toUri().getPath()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the names of the files and folders directly under this folder."""
        if not self._file_system.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._file_system.exists(self._path.suffix(f"/{relative_path}"))


def resolve_file_system(address: tuple[str, str]) -> tuple[FileSystem, str]:
    """Resolve a `Folder.address` to a PyArrow file system and the folder's path within it."""
    file_system, bucket = FileSystem.from_uri(address[0].replace("s3a://", "s3://"))
    return file_system, bucket.rstrip("/") + address[1]


class TemporaryFolder(Folder):
    """A new, uniquely named folder. Unlike `Folder`, it supports deletion because it holds only its owner's data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.location)
        self.create()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
