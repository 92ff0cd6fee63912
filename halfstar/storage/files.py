"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def _resolve_hadoop_path(
    context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def names_descending(context: SparkContext, pattern: str) -> Iterator[str]:
    """Return the names of the files and directories matching a glob, in descending order."""
    fs, hadoop_path = _resolve_hadoop_path(context, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def exists(context: SparkContext, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    return fs.exists(hadoop_path)


def qualify_path(context: SparkContext, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(context: SparkContext, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_header_reader(context: SparkContext, size: int) -> Callable[[str], bytes]:
    """Return a function that reads a file's first ``size`` bytes, decompressing as Spark would."""
    hadoop = context._jvm.org.apache.hadoop
    conf = context._jsc.hadoopConfiguration()
    path_class = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_header(path: str) -> bytes:
        hadoop_path = path_class(path)
        codec = codec_factory.getCodec(hadoop_path)
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        try:
            if codec is not None and stream.read() >= 0:
                stream.seek(0)
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    return read_header


def write_text(context: SparkContext, path: str, text: str, overwrite: bool) -> None:
    """Write a small text file in place. Not atomic: an interruption can leave a partial file."""
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(context: SparkContext, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text(context, f"{path}.draft", text, overwrite=False)
    rename(context, f"{path}.draft", path)


def rename(context: SparkContext, src: str, dst: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(context, src)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(context, dst)[1]):
        raise OSError(f"could not create {dst}")


class TemporaryDirectory:
    """A uniquely named directory, deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, context: SparkContext, parent: str) -> None:
        self._system, self._location = _resolve_hadoop_path(
            context, f"{parent}/halfstar-{uuid4().hex}"
        )
        self.path = self._system.makeQualified(self._location).toString()
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
