"""A directory on any file system that Spark can access: local, HDFS or an object store."""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FILE_NOT_FOUND_EXCEPTIONS = (
    "java.io.FileNotFoundException",
    "java.nio.file.NoSuchFileException",
)

_METADATA_LOCKS = [threading.Lock() for _ in range(64)]


def _get_metadata_lock(name: str) -> threading.Lock:
    """Return the lock guarding a metadata file, which is renamed separately from its checksum."""
    return _METADATA_LOCKS[hash(name) % len(_METADATA_LOCKS)]


class Folder:
    """Lists a directory and manages its small JSON metadata files. Row I/O is left to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same on every node."""
        return self._files.makeQualified(self._location).toString()

    def ensure(self, name: str = ".") -> str:
        """Create the directory or a subdirectory if missing, and return this directory's URI."""
        self._files.mkdirs(self._child(name))
        return self.uri()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def names(self, name: str = ".") -> list[str]:
        """List the entry names in the directory or a subdirectory; empty if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in an existing subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def file_count(self, name: str) -> int:
        """Return the number of files in an existing subdirectory."""
        return self._files.getContentSummary(self._child(name)).getFileCount()

    def any_data_file(self, name: str) -> str | None:
        """Return the path of one data file in an existing subdirectory, without a full listing."""
        statuses = self._files.listStatusIterator(self._child(name))
        while statuses.hasNext():
            file_name = statuses.next().getPath().getName()
            if not file_name.startswith(("_", ".")):
                return f"{name}/{file_name}"
        return None

    def move_into(self, name: str, target: "Folder") -> None:
        """Move a file to the same relative path under another directory."""
        destination = target._child(name)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._child(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def _versions(self, name: str) -> list:
        """Return the candidate paths of a metadata file, in lookup order.

        On many file systems an overwrite is not atomic: the old file is deleted, then the new one
        is renamed. Between those steps, or after a crash there, only the pending ``.next`` file
        exists. It may be renamed during the lookup, so the final path is tried again.
        """
        path = self._child(name)
        return [
            path,
            self._hadoop_path(path.getParent(), f".{path.getName()}.next"),
            path,
        ]

    def has_note(self, name: str) -> bool:
        """Return whether a metadata file has ever been written."""
        return any(map(self._files.exists, self._versions(name)))

    def _content(self, path) -> bytes | None:
        """Read a file's bytes, or return ``None`` if it is missing or is removed while opening."""
        try:
            if not self._files.exists(path):
                return None
            with closing(self._files.open(path)) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in _FILE_NOT_FOUND_EXCEPTIONS:
                return None
            raise

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return ``None`` if missing; raise ``OSError`` if corrupt."""
        try:
            with _get_metadata_lock(name):
                contents = map(self._content, self._versions(name))
                content = next((data for data in contents if data is not None), None)
            return None if content is None else json.loads(content)
        except (ValueError, Py4JJavaError) as error:
            raise OSError(f"the note {self.path}/{name} is damaged") from error

    def write_note(self, name: str, content: Any) -> None:
        """Write a JSON metadata file. After any crash, readers see the old or the new version."""
        final_path, pending_path, _ = self._versions(name)
        temp_path = self._hadoop_path(
            final_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        with _get_metadata_lock(name):
            if self._files.exists(final_path):
                self._rename(temp_path, pending_path)
                temp_path = pending_path
            self._rename(temp_path, final_path)

    def _rename(self, source, target) -> None:
        """Rename a file, overwriting the target, which a plain rename may refuse to do."""
        if self._files.exists(target) or not self._files.rename(source, target):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, options)

    def _create(self, name: str) -> str:
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        path = self._create(name)
        self._files.deleteOnExit(self._child(name))
        return path

    @contextmanager
    def staging(self, name: str) -> Iterator[str]:
        """Yield a new staging directory, deleted on success and kept for recovery on failure."""
        yield self._create(name)
        self._files.delete(self._child(name), True)
