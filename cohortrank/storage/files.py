"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from cohortrank.storage.workspace import unique_name

_COPY_BUFFER_BYTES = 1024 * 1024


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._fs.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(directory))
        )
        # Join in the JVM to avoid a Py4J call per entry: a streaming table has one entry per batch.
        listing = self._gateway.jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. The path must not already exist."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def concatenate(self, source_paths: Sequence[str], path: str) -> None:
        """Concatenate the source files into a new file. The sources may be removed in the process.

        File systems with native concat support, such as HDFS, do this without copying data.
        Otherwise the bytes are streamed through a fixed-size buffer.
        """
        target = self._path(path)
        sources = [self._path(source_path) for source_path in source_paths]
        sources = [
            source for source in sources if self._fs.getFileStatus(source).getLen() > 0
        ]
        if sources and self._fs.hasPathCapability(target, "fs.capability.paths.concat"):
            self._fs.create(target, False).close()
            self._fs.concat(target, self._array(self._path, sources))
            return
        with closing(self._fs.create(target, False)) as output:
            for source in sources:
                with closing(self._fs.open(source)) as stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, _COPY_BUFFER_BYTES
                    )

    def replace_file(self, source: str, target: str) -> None:
        """Rename a completed file to ``target``, overwriting any existing file."""
        rename = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._path(source),
            self._path(target),
            self._array(rename, [rename.OVERWRITE]),
        )

    def replace_folder(self, source: str, target: str) -> None:
        """Rename a directory to ``target``, keeping any existing one as a sibling backup."""
        parent, _, name = self.absolute(target).rpartition("/")
        backup_moves = [
            (target, f"{parent}/_replaced-{name}-{unique_name()}")
        ] * self.exists(target)
        for old_path, new_path in [*backup_moves, (source, target)]:
            if not self._fs.rename(self._path(old_path), self._path(new_path)):
                raise OSError(f"could not rename {old_path} to {new_path}")

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a new staging directory next to the given path and delete it on exit."""
        parent = self._path(self.absolute(beside)).getParent()
        staging_dir = self._path(parent, f"_staging-{unique_name()}")
        self._fs.mkdirs(staging_dir)
        try:
            yield staging_dir.toString()
        finally:
            self._fs.delete(staging_dir, True)

    def _array(self, element_type, items: Sequence):
        array = self._gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
