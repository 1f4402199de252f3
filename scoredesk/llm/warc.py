"""Write pages to WARC archives and read archives of any size in parallel.

The reader splits every file into byte ranges. Each task scans its range for the gzip magic number,
accepts a candidate only if it decodes to a WARC record, and reads the records that start inside the
range. A single large file can therefore be read across the whole cluster without an index.

Tasks open files with ``pyarrow.fs``, so the directory must be on shared storage that it
supports: a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.llm.warc_records import ArchiveReader, WarcMember, encode_record
from scoredesk.plans.joins import lookup_join, splittable_join
from scoredesk.plans.shipping import ship_package
from scoredesk.plans.workspace import materialize
from scoredesk.sources.files import glob, qualify_path

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Source WARC header for each string column. The page id is an extension field.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": "string",
        "offset": "int64",
        **dict.fromkeys(_COLUMN_TO_HEADER, "string"),
        "payload": "binary",
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url``, ``html``; return each file's ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls
    last) gets a response record and the others get revisit records. Duplicate rows each get a record
    of the same type. Null html becomes an empty payload, a null url becomes ``about:blank``, and other
    columns are ignored. ``output_dir`` must be new or empty. Files are written to a temporary path
    and renamed on completion, so task retries leave no partial or duplicate archives.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if glob(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    ship_package(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sha = F.sha2(payload, 256).alias("sha")
    hashed_df = pages.select("page_id", "url", payload.alias("payload"), sha)
    originals = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    originals = materialize(originals.drop("pages"), "originals")
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first := next(members, None):
            filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            count = _write_file(output_dir, filename, chain([first], members))
            yield pa.record_batch(
                {"path": [f"{output_dir}/{filename}"], "records": [count]}
            )

    joined_df = lookup_join(hashed_df, originals, ["sha"], "left")
    return materialize(
        joined_df.mapInArrow(write_partition, "path string, records long"), "archives"
    )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in ``input_dir``, regardless of ``split_bytes``.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``date``, ``url``,
    ``page_id``, ``refers_to_record``, ``stated_digest`` and ``payload``; missing headers are null.
    A corrupt file raises an error if ``strict`` is set; otherwise only its invalid gzip members are
    skipped. A directory with no archives gives an empty DataFrame.
    """
    empty_df = spark.createDataFrame(_RECORD_SCHEMA.empty_table())
    if not glob(spark, input_dir):
        return empty_df
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("path", F.explode(starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        -(-total_bytes // SPLIT_BYTES), spark.sparkContext.defaultParallelism
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, location = _resolve_path(split["path"])
            with file_system.open_input_file(location) as file:
                reader = ArchiveReader(file, split["path"])
                members = reader.members(
                    split["start"], split["start"] + split_bytes, strict
                )
                yield from _batches(split["path"], members)

    return splits.repartition(n_partitions).mapInArrow(read_partition, empty_df.schema)


def index_records(records: DataFrame) -> DataFrame:
    """Return each record's location and its full payload's size and SHA-256, resolving revisits.

    ``refers_to`` is the page id of the response that a revisit references. If that response is not
    in ``records``, ``refers_to`` and the payload columns are null.
    """
    metadata = records.select(
        F.col("page_id").try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *("record_type", "record_id", "refers_to_record", "url", "path", "offset"),
    )
    metadata = materialize(metadata, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    full_records = metadata.filter(~is_revisit)
    targets = full_records.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *("payload_bytes", "payload_digest"),
    ).dropDuplicates(["refers_to_record"])
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = splittable_join(revisits, targets, ["refers_to_record"], "left")
    return full_records.unionByName(resolved_revisits, allowMissingColumns=True).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url", "path", "offset"),
    )


def _encode_page_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{page['sha']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["sha"])
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return encode_record(
        headers, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _write_file(output_dir: str, filename: str, members: Iterator[bytes]) -> int:
    file_system, location = _resolve_path(output_dir)
    file_system.create_dir(location)
    temp_path = f"{location}/_{filename}.{uuid.uuid4().hex}"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for count, member in enumerate(members, start=1):
            file.write(member)
    file_system.move(temp_path, f"{location}/{filename}")
    return count


def _batches(path: str, members: Iterator[WarcMember]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for member in members:
        fields = {
            column: member.headers.get(header)
            for column, header in _COLUMN_TO_HEADER.items()
        }
        rows.append(
            {"path": path, "offset": member.offset, "payload": member.payload, **fields}
        )
        buffered_bytes += len(member.block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
