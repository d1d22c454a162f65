"""File operations for any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def only_match(self) -> "Location":
        """Resolve this path as a glob pattern that must match exactly one file."""
        (file_status,) = self._fs.globStatus(self._path)
        return Location(self._spark, file_status.getPath().toString())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory. Only the subdirectory is deleted when the application exits."""
        temp_dir = f"{self.qualified().rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        path = self._java("org.apache.hadoop.fs.Path")(temp_dir)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return temp_dir

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"cannot create {self.qualified()}")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        delete_source, overwrite = False, True
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            delete_source,
            overwrite,
            self._conf,
        )
