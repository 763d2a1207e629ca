"""Read and write web archives in the ``.warc.zst`` format, using one task per archive."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eodlake.llm.rows import hash_sample
from eodlake.llm.side_tables import join_side_table
from eodlake.llm.texts import MAX_SLICE_BYTES, text_or_empty
from eodlake.llm.warc_format import (
    Frame,
    WarcError,
    dictionary_frame,
    digest,
    iter_frames,
    parse_record,
    serialize_record,
)
from eodlake.operators.joins import lookup
from eodlake.sources import files
from eodlake.sources.task_files import (
    require_empty_folder,
    open_file,
    resolve_filesystem,
    whole_file,
)
from eodlake.workspace import materialize_as_parquet

DICTIONARY_BYTES = 64 << 10
# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SAMPLE_BYTES_PER_PAGE = 8192
_PAGE_BATCH_SIZE = 256
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into one row per record. Files are streamed, so any size works.

    The columns are archive, offset, frame_bytes, record_id, record_type, ``fields`` (keyed by lowercase name),
    payload and error. Each record's version, required fields, length, digests and frame checksum are validated.
    If ``strict``, an invalid record fails the job. Otherwise it produces a row with only its location and
    ``error``, and the other records are unaffected.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_file(*resolve_filesystem(archive_path)) as stream:
                for frame in iter_frames(stream):
                    rows.append(_record_row(archive_path, frame, strict))
                    buffered_bytes += len(frame.content or frame.error or "")
                    if buffered_bytes > MAX_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    archive_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    dictionary_sample_pages: int = 500,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``folder``, which must be new or empty.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and its duplicates as revisits. Rows that tie for the largest id are all responses. The id is stored
    in the ``Page-ID`` field; a null id is omitted and sorts lowest. Null html becomes an empty payload, and a null
    url becomes ``about:blank``. Empty input produces no archive. The compression dictionary is trained on at most
    ``dictionary_sample_pages`` pages.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        struct(
            col("page_id").cast("bigint").alias("id"), text_or_empty("url").alias("url")
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(captures, date, dictionary_sample_pages)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_path = f"{folder}/pages-{TaskContext.get().partitionId():07d}.warc.zst"
        slices = (
            batch[i : i + _PAGE_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        rows = chain.from_iterable(batch.to_pylist() for batch in slices)
        if (first_row := next(rows, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with whole_file(*resolve_filesystem(archive_path)) as stream:
            stream.write(dictionary_frame(dictionary))
            for row in chain([first_row], rows):
                stream.write(compressor.compress(_page_record(date, **row)))
        yield pa.record_batch({"archive": [archive_path]})

    archives = _with_originals(captures, min_revisit_bytes).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").mode("append").save()
    files.touch(pages.sparkSession, f"{folder}/_SUCCESS")


def archived_pages(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to for each response or revisit.

    A revisit takes ``payload_bytes`` and the ``refers_to`` page id from the response it references. Both are null
    if that response is not in ``records``.
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    summaries = records.where(col("record_type").isin("response", "revisit")).select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        when(is_revisit, fields["warc-refers-to"])
        .otherwise(col("record_id"))
        .alias("source"),
    )
    summaries = materialize_as_parquet(summaries, "warc-records")
    responses, revisits = (
        summaries.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.groupBy("source").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved_revisits = lookup(
        revisits.drop("payload_bytes"),
        originals,
        ["source"],
        spread="page_id",
        how="left",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "source"
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit references. Duplicate payloads are combined before the shuffle."""
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = join_side_table(
        hashed,
        materialize_as_parquet(duplicates.drop("copies"), "originals"),
        "content",
        spread="page",
        how="left",
    )
    is_revisit = ~col("page.id").eqNullSafe(col("original.id"))
    return joined.select(
        "page", "payload", when(is_revisit, col("original")).alias("original")
    )


def _train_dictionary(captures: DataFrame, date: str, sample_size: int) -> bytes:
    """Train a Zstandard dictionary, padding with empty-payload records because the trainer rejects too few samples."""
    truncated = captures.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES_PER_PAGE)
    )
    rows = hash_sample(truncated, sample_size, "page").toArrow().to_pylist()
    rows += [
        {"page": {"id": page_id, "url": ""}, "payload": b""} for page_id in range(16)
    ]
    samples = [_page_record(date, **row) for row in rows]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()


def _page_record(
    date: str, page: dict, payload: bytes, original: dict | None = None
) -> bytes:
    payload_digest = digest(payload)

    def build_record_id(page_info: dict) -> str:
        name = f"{page_info['id']} {page_info['url']} {date} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page_info: dict) -> str:
        return quote(page_info["url"], safe="!#$%&'()*+,/:;=?@[]") or "about:blank"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _record_row(archive_path: str, frame: Frame, strict: bool) -> dict:
    location = {
        "archive": archive_path,
        "offset": frame.offset,
        "frame_bytes": frame.size,
    }
    try:
        if frame.error:
            raise WarcError(frame.error)
        fields, payload = parse_record(frame.content)
    except WarcError as error:
        if strict:
            raise WarcError(
                f"{archive_path} at byte {frame.offset}: {error}"
            ) from error
        return location | {"error": str(error)}
    metadata = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
    }
    return location | metadata | {"fields": fields, "payload": payload}
