"""Single files: messages dropped into an inbox folder, and texts written under a name that the data gives."""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def inbox_files_stream(spark: SparkSession, inbox: str, archive: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Files that arrive below ``inbox``, as a stream of messages.

    ``folder`` is the file's place below the inbox, such as ``OUT/orders``, and
    ``received_at`` the time it was written.  The id comes from path and time,
    so it is the same if a micro-batch runs again.  A body that is not UTF-8 is
    NULL.  Spark passes over files of no length.  With ``archive``, which must lie outside the inbox, files move there
    when a later micro-batch begins.  A name is read once; a message sent again needs a new one.
    """
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(inbox)
    top = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(top).toString()
    place = F.substring("path", len(top) + 2, 2**31 - 1)
    name = F.substring_index(place, "/", -1)
    return reader.load(inbox).select(
        F.xxhash64("path", "modificationTime").alias("msg_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.left(place, F.greatest(F.length(place) - F.length(name) - 1, F.lit(0))).alias("folder"),
        name.alias("file_name"), F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.lit("T").alias("on_time"), F.col("length").alias("file_bytes"))


def write_files(texts: DataFrame, folder: str) -> None:
    """Write ``document`` as UTF-8 to ``path`` below ``folder``, one file a row.

    A repeated task or run writes the same files again.  A path that would
    leave the folder is an error."""
    def write(rows: Iterator[Row]) -> None:
        store, top = file_store(folder)
        for row in rows:
            if ".." in row.path.split("/"):
                raise ValueError(f"path leaves the folder: {row.path}")
            target = f"{top}/{row.path.lstrip('/')}"
            store.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with store.open_output_stream(target) as out:
                out.write(row.document.encode("utf-8"))

    texts.where(F.col("path").isNotNull()).select("path", "document").foreachPartition(write)
