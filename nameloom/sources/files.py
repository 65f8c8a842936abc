"""Small text file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import closing
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop capability and option name for conditional writes, which create an object only if it does not exist.
CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. All paths are relative to it.

    Each instance tracks the files and directories created through it and can delete only those.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._path = self._hadoop_class("Path")
        self._root = self._path(root)
        self._system = self._root.getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )
        self._uri = self._system.makeQualified(self._root).toString()
        self._made: set[str] = set()

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of the root directory."""
        return self._uri

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(self._root, path))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, which defaults to the root directory."""
        statuses = self._system.globStatus(self._path(self._root, f"{subdir}/*")) or []
        return [status.getPath().getName() for status in statuses]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(self._root, path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(self._root, path))

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique path for a directory that the caller is about to write."""
        path = prefix + uuid.uuid4().hex
        self._made.add(path)
        return path

    def read_text(self, path: str) -> str:
        """Return the contents of a text file."""
        with closing(self._system.open(self._path(self._root, path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a file containing ``text``. Raise ``FileExistsError`` if it already exists."""
        self._put(path, text, overwrite=False)
        self._made.add(path)

    def replace_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a file, so readers never see a partial write."""
        self._put(path, text, overwrite=True)

    def made(self, path: str) -> bool:
        """Return whether ``path`` came from this instance's ``new_name`` or ``publish_text``."""
        return path in self._made

    def remove(self, path: str) -> None:
        """Delete a file or directory created by this instance (see ``made``)."""
        if not self.made(path):
            raise PermissionError(f"{path} in {self._uri} was not made by this run")
        if not self._system.delete(self._path(self._root, path), True) and self.exists(
            path
        ):
            raise OSError(f"could not remove {path} in {self._uri}")
        self._made.discard(path)

    def _put(self, path: str, text: str, overwrite: bool) -> None:
        supports_conditional_create = self._system.hasPathCapability(
            self._root, CREATE_IF_ABSENT
        )
        (self._put_object if supports_conditional_create else self._put_by_draft)(
            path, text, overwrite
        )

    def _put_object(self, path: str, text: str, overwrite: bool) -> None:
        """Upload directly to an object store, where renames are copies but uploads are atomic and can be conditional."""
        exists_error = FileExistsError(f"{path} exists in {self._uri}")
        builder = (
            self._system.createFile(self._path(self._root, path))
            .recursive()
            .overwrite(overwrite)
        )
        if not overwrite:
            if self.exists(path):
                raise exists_error
            builder = builder.must(CREATE_IF_ABSENT, "true")
        try:
            with closing(builder.build()) as stream:
                stream.write(text.encode())
        except Py4JJavaError as error:
            if overwrite or not self.exists(path):
                raise
            # An upload retried after a lost response conflicts with its own object, so matching content is a success.
            if self.read_text(path) != text:
                raise exists_error from error

    def _put_by_draft(self, path: str, text: str, overwrite: bool) -> None:
        temp_path = self.new_name(f"{path}.draft-")
        try:
            (
                self._put_locally
                if self._uri.startswith("file:")
                else self._put_remotely
            )(temp_path, path, text, overwrite)
        finally:
            self.remove(temp_path)

    def _put_locally(
        self, temp_path: str, path: str, text: str, overwrite: bool
    ) -> None:
        """Write with OS calls, since Hadoop's local rename cannot atomically reject or replace an existing file."""
        source, target = (
            Path(self._uri.removeprefix("file:"), relative_path)
            for relative_path in (temp_path, path)
        )
        source.parent.mkdir(parents=True, exist_ok=True)
        source.write_text(text, "utf-8")
        if overwrite:
            source.replace(target)
        else:
            target.hardlink_to(source)

    def _put_remotely(
        self, temp_path: str, path: str, text: str, overwrite: bool
    ) -> None:
        source, target = (
            self._path(self._uri, relative_path) for relative_path in (temp_path, path)
        )
        with closing(self._system.create(source, False)) as stream:
            stream.write(text.encode())
        rename_enum = self._hadoop_class("Options$Rename")
        rename_options = self._context._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        try:
            file_context.rename(source, target, rename_options)
        except Py4JJavaError as error:
            if overwrite or not self.exists(path):
                raise
            raise FileExistsError(f"{path} exists in {self._uri}") from error

    def _hadoop_class(self, class_name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{class_name}")
