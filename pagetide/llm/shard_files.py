"""Binary files written by parallel tasks and committed together through a manifest.

Each task writes to a temporary file and renames it on completion. The final name and content
depend only on the task's rows, so retries and speculative attempts are idempotent. The manifest is
committed last with a single rename, and readers ignore any file it does not list.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.llm.workers import map_rows
from pagetide.sources.files import Folder

MANIFEST = "_manifest"
FILE_BYTES = 256 << 20
_MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string, items bigint"

Chunks = Iterator[tuple[bytes, int]]


def write_files(
    partitioned_rows: DataFrame,
    encode: Callable[[Iterator[tuple]], Chunks],
    location: str,
    suffix: str,
    file_bytes: int,
    metadata_files: dict[str, str] | None = None,
) -> None:
    """Write each partition to sequentially named files and commit them with a manifest.

    `encode` converts rows to `(bytes, item count)` chunks. Output rolls over to a new file after
    the chunk that reaches `file_bytes`. `metadata_files` are small text files committed with the
    manifest. Raises `FileExistsError` if the location already has a manifest. Uncommitted output
    from an interrupted run is overwritten.
    """
    folder = Folder(partitioned_rows.sparkSession, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder / MANIFEST)
    with folder.workspace() as workspace:
        output_dir = folder.location
        staging_dir = workspace.location

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            chunks = encode(rows)
            for file_index, first_chunk in enumerate(chunks):
                name = f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}{suffix}"
                file_stats = _write_file(
                    chain([first_chunk], chunks),
                    staging_dir,
                    f"{output_dir}/{name}",
                    file_bytes,
                )
                yield tuple([value] for value in (name, *file_stats))

        file_window = Window.orderBy("file")
        manifest = map_rows(partitioned_rows, write_partition, _MANIFEST_SCHEMA).select(
            "*",
            (F.sum("items").over(file_window) - F.col("items")).alias("items_before"),
            (F.row_number().over(file_window) - 1).alias("position"),
        )
        manifest.write.json(workspace / "manifest/files")
        for name, text in (metadata_files or {}).items():
            workspace.create_text(f"manifest/{name}", text)
        folder.move_in(workspace / "manifest", MANIFEST)


def _write_file(
    chunks: Chunks, staging_dir: str, target: str, file_bytes: int
) -> tuple[int, str, int]:
    filesystem, staging_path = _resolve_filesystem(staging_dir)
    filesystem.create_dir(staging_path)
    temp_path = f"{staging_path}/{uuid.uuid4().hex}.open"
    size, digest, n_items = 0, hashlib.sha256(), 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for content, count in chunks:
            stream.write(content)
            digest.update(content)
            size, n_items = size + len(content), n_items + count
            if size >= file_bytes:
                break
    filesystem.move(temp_path, _resolve_filesystem(target)[1])
    return size, digest.hexdigest(), n_items


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return each `file` with its `bytes`, `sha256`, `items`, `items_before` and `position`."""
    schema = f"{_MANIFEST_SCHEMA}, items_before bigint, position int"
    return spark.read.schema(schema).json(f"{location}/{MANIFEST}/files")


def read_files(
    spark: SparkSession,
    location: str,
    decode: Callable[[pa.NativeFile, int], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Read one committed file per task, passing its stream and `items_before` to `decode`."""
    root = Folder(spark, location).location
    manifest = read_manifest(spark, root)

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, size, items_before in files:
            with _open_with_size_check(f"{root}/{name}", size) as stream:
                yield from decode(stream, items_before)

    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), "position"
    )
    return map_rows(
        partitioned_manifest.select("file", "bytes", "items_before"),
        read_partition,
        schema,
    )


@contextmanager
def _open_with_size_check(location: str, size: int) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        if stream.size() != size:
            raise ValueError(
                f"{location} has {stream.size()} bytes, but {size} were published"
            )
        yield stream


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
