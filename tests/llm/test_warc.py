"""Tests for WARC writing and parsing. All pages are synthetic, and some records are deliberately malformed."""

import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from eodlake.llm.warc import archived_pages, read_archives, write_archives
from eodlake.llm.warc_format import WarcError, iter_frames, parse_record
from tests.builders import values
from tests.llm.corpus import generate_text

NOON = datetime(2024, 1, 20, 12, tzinfo=UTC)
LONG_PAGE = f"<p>{generate_text(1, 100_000)}</p>"
PAGES = [
    *(
        (
            page_id,
            f"https://a.example/{page_id}",
            f"<p>{generate_text(page_id, 50)}</p>",
        )
        for page_id in range(40)
    ),
    *(
        (page_id, "https://b.example/", "<h1>Gone for göod</h1>")
        for page_id in range(100, 160)
    ),
    (200, None, None),
    (201, "http://c.example/a b\r\nWARC-Type: x", ""),
    (202, "é", LONG_PAGE),
    (None, "u", LONG_PAGE),
    (203, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
    (204, "u", "twice"),
    (204, "u", "twice"),
]
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-20T12:00:00Z\r\n"
    b"WARC-Target-URI: http://a.example/\r\nNote: two\r\n\tlines\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = zstandard.train_dictionary(
    2000, [RECORD + generate_text(seed, 20).encode() for seed in range(200)]
)


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*", "1 AS payload", "2 AS page", "3 AS content", "4 AS original"
    )


def build_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def compress_record(record=RECORD):
    return zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress(
        record
    )


@pytest.mark.parametrize(("min_bytes", "broadcast_limit"), [(0, "10m"), (24, "-1")])
def test_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, configure, tmp_path, min_bytes, broadcast_limit
):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        max_id = max(
            pid
            for pid, _, body in PAGES
            if (body or "") == (html or "") and pid is not None
        )
        refers_to = max_id if max_id != page_id and len(payload) >= min_bytes else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "response" if refers_to is None else "revisit",
            refers_to,
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    archive_dir = str(tmp_path / "crawl of 50%")
    write_archives(
        create_pages_df(spark, PAGES), archive_dir, NOON, min_revisit_bytes=min_bytes
    )
    records_df = read_archives(spark, archive_dir)
    actual_df = archived_pages(records_df)
    assert values(actual_df, *actual_df.columns) == Counter(
        build_expected_row(*page) for page in PAGES
    )
    assert set(values(records_df, "payload")) == {
        (html or "").encode() for _, _, html in PAGES
    }


def test_archive_is_readable_by_standard_zstd_decoder(spark, tmp_path):
    write_archives(create_pages_df(spark, PAGES[:1]), str(tmp_path), NOON)
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        archive[8 + size :], allow_extra_data=False
    )
    assert (magic, zstandard.get_frame_parameters(archive[8 + size :]).dict_id) == (
        0x184D2A5D,
        dictionary.dict_id(),
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(b"</p>\r\n\r\n")
    assert b"\r\nWARC-Date: 2024-01-20T12:00:00Z\r\n" in record


def test_empty_input_round_trip(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "none"), NOON)
    assert archived_pages(read_archives(spark, str(tmp_path / "none"))).isEmpty()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    header = build_skippable_frame(0x184D2A5D, pack(DICTIONARY.as_bytes()))
    frames = list(
        iter_frames(
            io.BytesIO(
                header
                + compress_record()
                + build_skippable_frame(0x184D2A50, b"index")
                + compress_record()
            )
        )
    )
    assert [(frame.offset, frame.size, frame.content) for frame in frames] == [
        (len(header), len(compress_record()), RECORD),
        (len(header) + len(compress_record()) + 13, len(compress_record()), RECORD),
    ]
    fields, payload = parse_record(RECORD)
    assert (fields["note"], payload) == ("two lines", b"hello")
    assert [
        frame.content
        for frame in iter_frames(io.BytesIO(zstandard.compress(RECORD) * 2))
    ] == [RECORD] * 2


@pytest.mark.parametrize(
    ("sound", "broken", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"Note: two", b"Note two", "no field"),
        (b"WARC-Target-URI", b"Target", "Missing fields: warc-target-uri"),
        (b"12:00:00Z", b"noon", "WARC-Date"),
        (b"Length: 5", b"Length: 6", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"Note: two", b"WARC-Payload-Digest: sha1:AAAA", "warc-payload-digest"),
    ],
)
def test_rejects_malformed_record(sound, broken, error):
    with pytest.raises(WarcError, match=error):
        parse_record(RECORD.replace(sound, broken))


def test_permissive_read_isolates_corrupt_records_and_strict_read_raises(
    spark, tmp_path
):
    bad_checksum = compress_record()[:-1] + b"?"
    truncated = compress_record()[:-6]
    parts = [
        compress_record(),
        bad_checksum,
        compress_record(),
        b"?" * 20_000,
        compress_record(b"no record"),
        compress_record(),
        truncated,
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(
        build_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes()) + b"".join(parts)
    )
    (tmp_path / "without dictionary.warc.zst").write_bytes(compress_record())
    actual = (
        read_archives(spark, str(tmp_path), strict=False)
        .orderBy("archive", "offset")
        .collect()
    )
    assert [row.payload for row in actual] == [
        b"hello",
        None,
        b"hello",
        None,
        None,
        b"hello",
        None,
        None,
    ]
    assert all((row.error is None) == (row.record_type == "resource") for row in actual)
    with pytest.raises(Exception, match="WarcError.* at byte"):
        read_archives(spark, str(tmp_path)).count()
