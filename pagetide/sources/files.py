"""Utilities for listing, naming and publishing files on Spark's configured file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Without a limit, a stream's first micro-batch would process the entire backlog.
FILES_PER_BATCH = 1_000


def scanned_bytes(scan_df: DataFrame) -> int:
    """Return the total input file size of a DataFrame created directly by a reader."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's leaf relations, excluding those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader that accepts files of any age.

    Files must appear atomically, for example through a rename, and paths must not be reused.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._to_path = self._hadoop.fs.Path
        root = self._to_path(str(location))
        self._fs = root.getFileSystem(self._settings)
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._to_path(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.location) + 1 :] for match in matches
        )

    def modification_times(self) -> dict[str, int]:
        """Map the relative path of each file visible to Spark to its modification time in ms."""
        mtimes, folders = {}, [""]
        for folder in folders:
            for status in self._fs.listStatus(self._path(folder)):
                name = status.getPath().getName()
                if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
                    continue
                if status.isDirectory():
                    folders.append(f"{folder}{name}/")
                else:
                    mtimes[folder + name] = status.getModificationTime()
        return mtimes

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode("utf-8"))

    def create_file(
        self, name: str, content: bytes, followed_by: Sequence[str] = ()
    ) -> None:
        """Atomically create a file by concatenating `content` and the files in `followed_by`."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_name), False)) as stream:
            stream.write(content)
            for part in followed_by:
                with closing(self._fs.open(self._path(part))) as source:
                    self._hadoop.io.IOUtils.copyBytes(source, stream, 1 << 20)
        self.move_in(self / temp_name, name)

    def move_in(self, source: str, name: str, *, replace: bool = False) -> None:
        """Rename `source` to `name`, atomically overwriting any existing file if `replace`."""
        src, dst = self._to_path(source), self._path(name)
        if not self._fs.exists(dst):
            self._fs.mkdirs(dst.getParent())
            if not self._fs.rename(src, dst):
                raise OSError(f"could not rename {source} to {self / name}")
        elif replace:
            rename_enum = getattr(self._hadoop.fs, "Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.fs.FileContext.getFileContext(
                dst.toUri(), self._settings
            )
            context.rename(src, dst, options)
        else:
            raise FileExistsError(self / name)

    @contextmanager
    def workspace(self) -> Iterator["Folder"]:
        """Yield a unique, hidden staging subfolder and delete it on exit."""
        name = f"_work-{uuid.uuid4().hex}"
        try:
            yield Folder(self._spark, self / name)
        finally:
            self._fs.delete(self._path(name), True)
