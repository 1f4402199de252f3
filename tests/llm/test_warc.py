from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scoredesk.llm.warc import index_records, read_archives, write_archives
from scoredesk.llm.warc_records import ArchiveReader, encode_record
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_clashing_columns


def make_warc_record(block: bytes, level: int = 6) -> bytes:
    """Build a synthetic gzipped WARC record. Level 0 stores the block uncompressed."""
    return gzip.compress(
        gzip.decompress(encode_record({"WARC-Type": "resource"}, block)), level
    )


def read_blocks_by_split(
    content: bytes, split: int, strict: bool = True
) -> list[bytes]:
    def read_split(start: int):
        return ArchiveReader(pa.BufferReader(content), "test").members(
            start, start + split, strict
        )

    return [
        member.block
        for start in range(0, len(content), split)
        for member in read_split(start)
    ]


@pytest.mark.parametrize("split", [1, 7, 100, 10**6])
def test_reads_each_record_once_despite_false_boundaries(split):
    nested = make_warc_record(b"nested") + make_warc_record(b"archive")
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        nested,
        gzip.compress(b"no record"),
        nested + b"!",
        b"last",
    ]
    content = b"".join(make_warc_record(block, level=0) for block in blocks)
    assert read_blocks_by_split(content, split) == blocks


@pytest.mark.parametrize("split", [9_001, 70_000])
def test_reads_records_and_nested_archives_larger_than_split(split):
    rng = random.Random(2)
    nested = b"".join(make_warc_record(rng.randbytes(900)) for _ in range(200))
    blocks = [rng.randbytes(size) for size in (10, 1_200_000, *[3_000] * 60)] + [
        nested,
        b"last",
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_warc_record(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [13, 10**6])
@pytest.mark.parametrize("place", [0, 1, 2])
def test_corrupt_record_raises_or_is_skipped(split, place):
    blocks = [b"first", b"second", b"third"]
    members = [make_warc_record(block) for block in blocks]
    # Truncate one gzip member to simulate corruption.
    members[place] = members[place][:-5]
    with pytest.raises(ValueError, match="damaged|does not start"):
        read_blocks_by_split(b"".join(members), split)
    del blocks[place]
    assert read_blocks_by_split(b"".join(members), split, strict=False) == blocks


def test_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    output_dir = tmp_path / "an odd+name"
    pages = [
        (n, f"http://example.com/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    files_df = write_archives(
        with_clashing_columns(create_df(spark, "pages", pages)), str(output_dir)
    )
    assert files_df.agg(F.sum("records")).first()[0] == len(pages)
    expected = [(str(n), url, (html or "").encode()) for n, url, html in pages]
    for split_bytes in (333, 2**24):
        records_df = read_archives(spark, str(output_dir), split_bytes)
        assert_same_rows(records_df.select("page_id", "url", "payload"), expected)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(pages)
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, "pages", pages), str(output_dir))


def test_revisit_records_handle_null_ids_and_duplicate_rows(spark, tmp_path):
    html = "p" * 100
    pages_df = create_df(spark, "pages", [(n, None, html) for n in (None, 1, 1, 2, 2)])
    write_archives(pages_df, str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    metadata = (100, hashlib.sha256(html.encode()).hexdigest())
    expected = [(1, *metadata, "response", None)] * 2 + [
        (n, *metadata, "revisit", 1) for n in (None, 2, 2)
    ]
    assert_same_rows(index_records(records_df).drop("url", "path", "offset"), expected)
    assert to_tuples(
        records_df.filter("record_type = 'revisit'").select("payload").distinct()
    ) == [(b"",)]


def test_corrupt_file_fails_job_only_in_strict_mode(spark, tmp_path):
    Path(tmp_path, "cut.warc.gz").write_bytes(
        make_warc_record(b"sound") + make_warc_record(b"cut short")[:-9]
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()
    assert read_archives(spark, str(tmp_path), strict=False).count() == 1
