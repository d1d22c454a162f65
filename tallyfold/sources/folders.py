"""Read folders as DataFrames of ``file_id``, ``file_name`` and ``content``, and write them back.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but every input file needs a
validation result. Tasks therefore list and open files directly through Arrow's file systems. Only file
names are joined or shuffled; a file's bytes are read by the task that decodes them.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.hints import spread
from tallyfold.session import register_module_by_value
from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import stage, stage_from_files

# Names that start with "~$" are the lock files of open workbooks.
IS_WORKBOOK_NAME = (
    "(endswith(lower(file_name), '.xlsx') AND NOT startswith(file_name, '~$'))"
)

_LISTING_SCHEMA = "stored_name string"
_NAMES_PER_BATCH = 10_000

# Marks a content column as the unmodified bytes of the row's source. Spark drops it if the column is replaced.
_AS_STORED_METADATA = {"as_stored": True}


def resolve_executor_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that executors use to access ``folder``."""
    return re.sub("^s3[an]:", "s3:", Location(spark, folder).uri())


@contextmanager
def publish_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a temp file from a task, then rename it. A failed task leaves only the temp file, with a non-workbook name."""
    filesystem, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{root}/{name}")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``stored_name`` of every entry currently in ``folder``."""
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = resolve_executor_uri(spark, folder)

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for entries in batched(
            filesystem.get_file_info(FileSelector(root)), _NAMES_PER_BATCH
        ):
            yield pa.record_batch(
                {"stored_name": [entry.base_name for entry in entries]}
            )

    return stage(
        spark.range(1, numPartitions=1).mapInArrow(list_names, _LISTING_SCHEMA),
        "listing",
    )


def make_content_reader() -> Callable[[pa.Scalar], bytes | None]:
    """Return a per-task function that reads a file's bytes from its ``source``, or passes inline bytes through."""
    get_filesystem = cache(FileSystem.from_uri)

    def read_content(value: pa.Scalar) -> bytes | None:
        source = value.as_py()
        if not isinstance(source, dict):
            return source
        filesystem, root = get_filesystem(source["folder"])
        if (
            source["name"] is None
            or not filesystem.get_file_info(path := f"{root}/{source['name']}").is_file
        ):
            return None
        with filesystem.open_input_file(path) as stream:
            return stream.read()

    return read_content


def defer_content_read(files: DataFrame) -> DataFrame:
    """Replace unmodified, folder-backed content with its ``source``, to be read later via ``make_content_reader``.

    Spark then prunes the UDF that reads the content, which would need a second Python worker in every task.
    """
    fields = {field.name: field for field in files.schema}
    if (
        fields["content"].metadata == _AS_STORED_METADATA
        and "source" in fields
        and not fields["source"].nullable
    ):
        return files.drop("content").withColumnRenamed("source", "content")
    return files


def _with_content(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the workbooks in the manifest. Non-workbook names, subfolders and missing files get null content."""

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = make_content_reader()
        for sources in batches:
            yield from (pa.array([reader(source)], pa.binary()) for source in sources)

    uri = F.lit(resolve_executor_uri(manifest.sparkSession, folder))
    source = F.struct(
        uri.alias("folder"),
        F.expr(f"if({IS_WORKBOOK_NAME}, stored_name, NULL) AS name"),
    )
    content = read_contents(source).alias("content", metadata=_AS_STORED_METADATA)
    return spread(manifest, "file_id").select(
        "file_id", "file_name", content, source.alias("source")
    )


def _with_file_id(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "xxhash64(stored_name) AS file_id", "stored_name AS file_name", "*"
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file or glob at ``path``. The file id is a hash of the name."""
    files = spark.read.format("binaryFile").load(path)
    named_files = files.select(
        F.substring_index("path", "/", -1).alias("stored_name"), "content"
    )
    return _with_file_id(named_files).drop("stored_name")


def read_folder(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Return one row per entry in ``folder``, regardless of name or size. ``source`` holds the content's location.

    ``manifest`` lists the files to read, mapping each ``stored_name`` to its ``file_id`` and ``file_name``.
    Without a manifest, the file id is a hash of the name.
    """
    return _with_content(
        _with_file_id(list_folder(spark, folder)) if manifest is None else manifest,
        folder,
    )


class FolderWatcher:
    """Stream each entry in ``folder`` once, regardless of age. Move files in only once they are fully written.

    ``look`` appends unseen names to the Parquet table at ``arrivals_path``, and the stream reads from
    that table. Only one watcher may use a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        arrivals_path: str,
        files_per_batch: int = 10_000,
    ):
        self._spark = spark
        self._folder = folder
        self._arrivals = arrivals_path
        self._files_per_batch = files_per_batch

    def look(self) -> None:
        new_files = list_folder(self._spark, self._folder)
        # The first poll writes even an empty listing, because its micro-batch creates the job's tables.
        if Location(self._spark, self._arrivals).exists():
            seen_files = self._spark.read.schema(_LISTING_SCHEMA).parquet(
                self._arrivals
            )
            new_files = stage(
                new_files.join(seen_files, "stored_name", "left_anti"), "arrivals"
            )
            if new_files.isEmpty():
                return
        new_files.hint("rebalance").write.option(
            "maxRecordsPerFile", self._files_per_batch
        ).parquet(self._arrivals, "append")

    def files(self) -> DataFrame:
        """Poll the folder once and return a stream of the files found by this and later polls."""
        self.look()
        names = (
            self._spark.readStream.schema(_LISTING_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(self._arrivals)
        )
        return _with_content(_with_file_id(names), self._folder)


def restore_archive(
    files: DataFrame, folder: str, stored_name_expr: str = "concat(file_id, '.xlsx')"
) -> DataFrame:
    """Write an archive table out as files from the executors, and return the folder's manifest.

    ``stored_name_expr`` is the SQL expression for each file's name. The default uses the file id, because
    an archived name may be invalid on the target file system.
    """
    Location(files.sparkSession, folder).make_folder()
    uri = resolve_executor_uri(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["stored_name"].to_pylist(), batch["content"]
            ):
                with publish_file(uri, name) as stream:
                    stream.write(content.as_py() or b"")
            yield batch.drop_columns(["content"])

    named_files = files.selectExpr(
        f"{stored_name_expr} AS stored_name", "file_id", "file_name", "content"
    )
    return stage_from_files(
        named_files.mapInArrow(write_files, named_files.drop("content").schema),
        "register",
    )


register_module_by_value(__name__)
