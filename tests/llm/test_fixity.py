"""Tests for WARC writing, indexing and fixity audits, using synthetic records and corruption."""

import gzip
import hashlib
import random
import re
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm.fixity import MerkleTrees, audit_replica, find_mismatched_ranges
from millwright.llm.warc import index_archives, build_resource_record, write_archives
from millwright.operators.skew import GROUP_ROWS_CONF_KEY
from tests.conditions import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text, collect_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_merkle_trees(spark, folder, archives, salvage=False):
    folder.mkdir()
    for name, records in archives.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return MerkleTrees.of(index_archives(spark, str(folder), salvage))


def test_written_records_are_framed_by_content_length_and_indexed(spark, tmp_path):
    blocks = [
        *EDGE_CASE_TEXTS,
        "see WARC/1.1\r\n\r\n",
        random_text("long", 100_000),
        "twice",
        "twice",
    ]
    rows = [
        (None, None if i % 2 else "http://a.example/\r\nx", page)
        for i, page in enumerate(blocks)
    ]
    pages = make_df(spark, rows, PAGE_SCHEMA).withColumn("record", F.lit(0)).coalesce(1)
    records = pages.withColumn(
        "record", build_resource_record(datetime(2024, 5, 6, tzinfo=UTC))
    )
    write_archives(records, str(tmp_path / "warc"))
    (file,) = (tmp_path / "warc").glob("part-*")
    data = gzip.decompress(file.read_bytes())
    offset = 0
    parsed_blocks = []
    expected = []
    while offset < len(data):
        header = re.compile(
            rb"(?s)WARC/1\.1\r\n.*?Content-Length: (\d+)\r\n\r\n"
        ).match(data, offset)
        end = header.end() + int(header[1]) + 4
        parsed_blocks.append(data[header.end() : end - 4].decode())
        expected.append(
            (
                offset,
                end - offset,
                hashlib.sha256(data[offset:end]).hexdigest(),
                file.name,
            )
        )
        offset = end
    assert sorted(parsed_blocks) == sorted(block or "" for block in blocks)
    index = index_archives(spark, str(tmp_path / "warc"))
    assert collect_tuples(index, "offset", "length", "digest", "archive") == expected
    assert set(collect_tuples(index, "target_uri")) == {
        ("about:blank",),
        ("http://a.example/x",),
    }


def test_offsets_are_exact_across_splits_and_blocks(spark, tmp_path):
    records = [make_warc_record(i, bytes(range(256)) * (i % 5)) for i in range(150)]
    (tmp_path / "big.warc").write_bytes(b"".join(records))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 7_001, GROUP_ROWS_CONF_KEY: 32}
    ):
        actual = collect_tuples(
            index_archives(spark, str(tmp_path)), "offset", "digest", "record_id"
        )
    offsets = accumulate(map(len, records), initial=0)
    digests = (hashlib.sha256(data).hexdigest() for data in records)
    assert actual == list(zip(offsets, digests, map(str, range(150))))


def test_audit_locates_each_corruption_type(spark, tmp_path):
    large_records = [make_warc_record(i, bytes([i % 256]) * 20_000) for i in range(300)]
    a, b, c = (make_warc_record(record_id, b"some bytes") for record_id in "abc")
    original = {
        "sub dir/sound+1": [a, a, b],
        "big": large_records,
        "cut": [a, b, c],
        "gone": [a],
        "hole": [a, b, c],
    }
    original |= {"swapped": [a, b], "lying": [a, b]}
    replica = original | {
        "big": [
            *large_records[:250],
            large_records[250].replace(b"\xfa", b"\xfb", 1),
            *large_records[251:],
        ],
        "cut": [a, b[:-1]],
        "gone": [],
        "hole": [b, c],
        "swapped": [b, a],
        "lying": [a.replace(b"Length: 10", b"Length: 99"), b],
        "new": [b"\xffjunk"],
    }
    trees = build_merkle_trees(spark, tmp_path / "a", original), build_merkle_trees(
        spark, tmp_path / "b", replica
    )
    altered_offset = sum(map(len, large_records[:250]))
    size = len(a)
    columns = "archive status record_id records offset length found_offset".split()
    assert set(collect_tuples(audit_replica(*trees), *columns)) == {
        ("sub dir/sound+1", "intact", None, None, None, None, None),
        (
            "big",
            "altered",
            "250",
            1,
            altered_offset,
            len(large_records[250]),
            altered_offset,
        ),
        ("cut", "altered", "b", 1, size, size, size),
        ("cut", "missing", "c", 1, 2 * size, size, None),
        ("gone", "missing", "a", 1, 0, size, None),
        ("hole", "missing", "a", 1, 0, size, None),
        ("hole", "moved", None, 2, size, 2 * size, 0),
        ("swapped", "moved", None, 1, 0, size, size),
        ("swapped", "moved", None, 1, size, size, 0),
        ("lying", "altered", "a", 1, 0, size, 0),
        ("new", "unexpected", None, 1, None, None, 0),
    }
    assert collect_tuples(
        find_mismatched_ranges(*trees).where("archive = 'big'"), "offset"
    ) == [(altered_offset >> 16 << 16,)]


def test_audit_locates_corruption_in_compressed_archives(spark, tmp_path):
    members = [
        gzip.compress(make_warc_record(i, random.Random(i).randbytes(3_000)))
        for i in range(40)
    ]
    corrupt_member = members[20][:500] + bytes(8) + members[20][508:]
    replica = {
        "sound.warc.gz": members,
        "cut.warc.gz": [*members[:30], members[30][:100]],
        "rotten.warc.gz": [*members[:20], corrupt_member, *members[21:]],
        "headless.warc.gz": [b"??", *members],
    }
    original = build_merkle_trees(
        spark, tmp_path / "a", dict.fromkeys(replica, members)
    )
    findings = audit_replica(
        original, build_merkle_trees(spark, tmp_path / "b", replica, salvage=True)
    )
    summary = findings.groupBy("archive", "status").agg(
        F.min(F.col("record_id").cast("int")).alias("first"),
        F.sum("records").alias("records"),
    )
    assert set(collect_tuples(summary, "archive", "status", "first", "records")) == {
        ("sound.warc.gz", "intact", None, None),
        ("cut.warc.gz", "altered", 29, 1),
        ("cut.warc.gz", "missing", 30, 10),
        # A record ends where the next one starts, and the corrupt gzip member is entirely unreadable.
        ("rotten.warc.gz", "altered", 18, 1),
        ("rotten.warc.gz", "missing", 19, 21),
        ("headless.warc.gz", "missing", 0, 40),
    }
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        index_archives(spark, str(tmp_path / "b"))


def test_audit_handles_malformed_index_rows_and_empty_replicas(spark, tmp_path):
    empty_trees = build_merkle_trees(spark, tmp_path / "empty", {})
    rows = [("x", 0, None, None, None, None)] * 2 + [
        (None, 0, 1, "d", "r", "u"),
        ("x", None, 1, "d", "r", "u"),
    ]
    index = make_df(spark, rows, empty_trees.records.toArrow().schema).withColumn(
        "bits", F.lit("mine")
    )
    assert collect_tuples(
        audit_replica(MerkleTrees.of(index), empty_trees), "archive", "status"
    ) == [("x", "missing")]
    assert audit_replica(empty_trees, empty_trees).collect() == []
