"""Landing raw payloads byte for byte, and auditing what landed.

Executors write the files themselves (``mapInArrow`` with ``pyarrow.fs``),
so bytes never pass through the Spark driver; any file system pyarrow can
open (local, HDFS, S3, GCS, ...) works. Each file is written under a
temporary name and then moved into place, so a retried or lost task never
leaves a partial file, and writing the same rows again gives identical
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesift.functions.cleaning import parse_iso_date
from lakesift.sources.lake import ensure_checkpoint_dir

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("relative_path", T.StringType()), T.StructField("size_bytes", T.LongType())]
)


def relative_to(path: Column, prefix: str) -> Column:
    """The part of ``path`` after ``prefix``; the path without scheme and host otherwise."""
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/", ""))


def _writer(root: str):
    """Build the per-partition writer; it imports what it needs on the executor."""

    def write_batches(batches):
        import uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root.removeprefix("file:")
        base = base.rstrip("/")
        for batch in batches:
            rels = batch.column("relative_path").to_pylist()
            sizes = []
            for rel, body in zip(rels, batch.column("body")):
                data = body.as_buffer() if body.is_valid else b""
                target = f"{base}/{rel.lstrip('/')}"
                parent = target.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                staging = f"{parent}/.{uuid.uuid4().hex}.landing"
                with fs.open_output_stream(staging) as out:
                    out.write(data)
                fs.move(staging, target)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array(sizes, pa.int64())],
                names=["relative_path", "size_bytes"],
            )

    return write_batches


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system Spark would use for it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def land_payloads(files: DataFrame, root: str) -> DataFrame:
    """Write each ``body`` to ``root/<relative_path>`` and return the manifest.

    ``files`` has ``relative_path`` and ``body``. The write runs once, here;
    the returned manifest (relative_path, size_bytes) is checkpointed so that
    reading it never writes again.
    """
    ensure_checkpoint_dir(files.sparkSession)
    writer = _writer(qualified(files.sparkSession, root))
    manifest = files.select("relative_path", "body").mapInArrow(writer, MANIFEST_SCHEMA)
    return manifest.checkpoint(eager=True)


def date_folder(path: Column) -> Column:
    """The ``ingest_date=YYYY-MM-DD`` folder of a raw path, as a date (null if invalid)."""
    return parse_iso_date(F.regexp_extract(path, r"ingest_date=([^/]*)/", 1))


def audit_files(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per landing run: does its expected file exist, its size, may it be transformed.

    A missing file is a row with ``exists`` false, not an error.
    """
    sizes = payloads.select(
        F.col("file_path"), F.octet_length("body").cast("bigint").alias("size_bytes")
    )
    joined = manifest.join(sizes, manifest["expected_path"] == sizes["file_path"], "left")
    exists = sizes["file_path"].isNotNull()
    return joined.select(
        manifest["run_id"],
        manifest["expected_path"],
        exists.alias("exists"),
        sizes["size_bytes"],
        (exists & (sizes["size_bytes"] > 0)).alias("is_usable"),
    )
