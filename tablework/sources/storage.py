"""Basic file operations for any filesystem that Spark can access."""

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from tablework.session import generate_unique_name

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoragePath:
    """A file or folder accessed through Hadoop's FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop("Path")(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme, without percent-encoding."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Resolve this existing path through any mounts, for :func:`resolve_arrow_filesystem`."""
        resolved = self._files.resolvePath(self._files.makeQualified(self._path))
        return resolved.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def count_children(self, pattern: str) -> int:
        """Count the entries in this folder whose names match a glob pattern."""
        if not self.exists():
            return 0
        return len(
            self._files.listStatus(self._path, self._hadoop("GlobFilter")(pattern))
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Atomically create a file containing ``text``, failing if it already exists."""
        folder = self._path.getParent().toString()
        temp_file = StoragePath(self._spark, f"{folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "StoragePath") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.qualified())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def copy_to(self, target: "StoragePath") -> None:
        """Copy this file to the file ``target``, overwriting any existing contents."""
        if target._files.isDirectory(target._path):
            raise IsADirectoryError(target.qualified())
        self._hadoop("FileUtil").copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            True,
            self._settings,
        )

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class ManagedFolder(StoragePath):
    """A new, uniquely named folder. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = generate_unique_name(label)
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder and everything this run has written to it."""
        self._files.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        """Delete a single entry that this run has written to the folder."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a plain name: {name!r}")
        self._files.delete(self._hadoop("Path")(f"{self.path}/{name}"), True)


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, for Python tasks with no JVM access."""
    scheme, _, rest = uri.partition(":")
    filesystem, path = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    return filesystem, path.rstrip("/")
