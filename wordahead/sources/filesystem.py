"""Directory listing and small metadata file I/O on any file system configured for Spark."""

from pyspark.sql import SparkSession


class Location:
    """A local path or remote URI, resolved through Hadoop in the same way as Spark's readers."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._address = self._path.toString()

    def __str__(self) -> str:
        return self._address

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._fs.globStatus(self._path))

    def require(self, description: str) -> "Location":
        """Return this location if it exists, else raise an error that includes ``description``."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self}")
        return self

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller just created."""
        self._fs.delete(self._path, True)
