"""Basic file operations on any storage that Spark can read, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self.uri: str = self._root.toString()

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        path = self._path(subdir)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        target_path = self._path(name)
        temp_path = target_path.suffix(
            f".{self._jvm.java.util.UUID.randomUUID()}.draft"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        path = self._path(f"{prefix}-{self._jvm.java.util.UUID.randomUUID()}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    def remove(self) -> None:
        """Recursively delete the directory. Intended for paths under a ``create_temporary`` directory."""
        self._fs.delete(self._root, True)
