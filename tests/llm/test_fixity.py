"""Test WARC fixity checks using synthetic archives with simulated corruption."""

import base64
import gzip
import hashlib
import random
import time
import tracemalloc
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, sha256
from tillcast.llm import fixity, warc

ARCHIVES_SCHEMA = "archive STRING, replica STRING, content BINARY"


@pytest.fixture(scope="module")
def records(spark):
    bodies = [random_text(seed, 400) for seed in range(60)] + [
        None,
        "\r\n\r\nWARC/1.1\r\n",
        random_text(1, 400_000),
    ]
    pages_df = spark.createDataFrame(list(enumerate(bodies)), "page INT, body STRING")
    uri = F.format_string("http://site.example/%d", "page")
    record = warc.resource_record(
        uri, F.lit("2025-01-01T00:00:00Z"), F.lit("text/plain"), F.col("body")
    )
    return [bytes(row[0]) for row in pages_df.orderBy("page").select(record).collect()]


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def make_gzip_record(chunk, repeats):
    """Build a gzipped WARC record that repeats ``chunk``, without materializing the full block."""
    digest = hashlib.sha256()
    compressor = zlib.compressobj(1, wbits=31)
    for _ in range(repeats):
        digest.update(chunk)
    header = (
        "WARC/1.1\r\nWARC-Record-ID: <urn:large>\r\n"
        f"WARC-Block-Digest: sha256:{digest.hexdigest()}\r\n"
        f"Content-Length: {len(chunk) * repeats}\r\n\r\n"
    )
    parts = [header.encode(), *[chunk] * repeats, b"\r\n\r\n"]
    return b"".join(map(compressor.compress, parts)) + compressor.flush()


def collect_findings(report, archive):
    rows = (row for row in report if row.archive == archive and row.status != "intact")
    return {(row.replica, row.status, row.offset) for row in rows}


def test_indexes_records_by_offset(spark, records):
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    third_party_record = b"WARC/1.0\r\nwarc-block-digest: sha1:%s\r\n" % digest
    third_party_record += b"content-length: 2\r\n\r\nhi\r\n\r\n"
    files = {
        "plain": [*records, third_party_record],
        "zipped": [gzip.compress(record) for record in records],
    }
    rows = [(name, "a", b"".join(parts)) for name, parts in files.items()]
    index = (
        warc.index_records(spark.createDataFrame(rows, ARCHIVES_SCHEMA))
        .orderBy("offset")
        .collect()
    )
    for name, parts in files.items():
        entries = [row for row in index if row.archive == name]
        assert [row.digest for row in entries] == [
            hashlib.sha256(part).hexdigest() for part in parts
        ]
        assert [row.length for row in entries] == list(map(len, parts))
        assert {row.condition for row in entries} == {"sound"}
        assert entries[3].target_uri == "http://site.example/3"


def test_verifies_large_gzip_record_with_bounded_memory(spark):
    original = make_gzip_record(bytes(1 << 20), 300)
    rows = [
        ("large", "a", original),
        ("large", "b", flip_bit(original, len(original) - 6)),
    ]
    index = (
        warc.index_records(spark.createDataFrame(rows, ARCHIVES_SCHEMA))
        .orderBy("replica")
        .collect()
    )
    assert [(row.condition, row.record_id, row.length) for row in index] == [
        ("sound", "<urn:large>", len(original)),
        ("unreadable", None, len(original)),
    ]
    tracemalloc.start()
    try:
        list(warc._iter_segments(original))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 7, 1 << 14])
def test_reads_gzip_records_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc, "_CHUNK_BYTES", chunk_bytes)
    record = gzip.decompress(make_gzip_record(b"ab\r\n\r\n", 5))
    variants = [record, flip_bit(record, len(record) - 9), record[:-1], record]
    members = [gzip.compress(variant, 0, mtime=0) for variant in variants]
    segments = list(warc._iter_segments(b"".join(members)))
    assert [segment.condition for segment in segments] == [
        "sound",
        "bad digest",
        "unreadable",
        "sound",
    ]
    assert [segment.length for segment in segments] == list(map(len, members))


def test_audit_locates_each_corruption_type(spark, records):
    original = b"".join(records)
    gzipped = [gzip.compress(record) for record in records[:9]]
    offsets = [sum(map(len, records[:count])) for count in range(len(records))]
    replica_b_files = {
        "same": original,
        "body": flip_bit(original, offsets[40] + 900),
        "marker": flip_bit(original, offsets[7]),
        "field": flip_bit(original, original.index(b"site.example", offsets[30])),
        "cut": original[: offsets[61] + 10],
        "grown": original[: offsets[61]] + b"junk" + original[offsets[61] :],
        "shrunk": original[: offsets[60]] + original[offsets[61] :],
        "void": None,
    }
    rows = [
        (name, replica, original)
        for name in [*replica_b_files, "lost"]
        for replica in "ac"
    ]
    rows += [(name, "b", content) for name, content in replica_b_files.items()] + [
        ("same", "b", original)
    ]
    rows += [("zip", replica, b"".join(gzipped)) for replica in "ab"]
    rows += [
        ("zip", "c", flip_bit(b"".join(gzipped), len(gzipped[0]) + 200)),
        (None, None, b"x"),
    ]
    report = fixity.audit(
        fixity.build_trees(spark.createDataFrame(rows, ARCHIVES_SCHEMA)), "abc"
    ).collect()

    assert [row.status for row in report if row.archive == "same"] == ["intact"] * 3
    assert collect_findings(report, "body") == {("b", "bad digest", offsets[40])}
    assert collect_findings(report, "marker") == {("b", "unreadable", offsets[7])}
    assert collect_findings(report, "field") == {("b", "differs", offsets[30])}
    assert collect_findings(report, "cut") == {
        ("b", "unreadable", offsets[61]),
        ("b", "missing", offsets[62]),
    }
    assert collect_findings(report, "grown") == {
        ("b", "unreadable", offsets[61]),
        ("b", "displaced", offsets[61] + 4),
        ("b", "displaced", offsets[62] + 4),
    }
    assert collect_findings(report, "shrunk") == {
        ("b", "missing", offsets[60]),
        ("b", "displaced", offsets[60]),
        ("b", "displaced", offsets[60] + len(records[61])),
    }
    assert collect_findings(report, "void") == {
        ("b", "empty", 0),
        *(("b", "missing", o) for o in offsets[1:]),
    }
    assert collect_findings(report, "lost") == {("b", "missing file", None)}
    assert collect_findings(report, "zip") == {("c", "unreadable", len(gzipped[0]))}


def test_audits_directories_from_independently_built_merkle_trees(
    spark, records, tmp_path
):
    original = b"".join(records[:5])
    for replica, content in {
        "east": original,
        "west": flip_bit(original, len(original) - 50),
    }.items():
        (tmp_path / replica / "2025").mkdir(parents=True)
        (tmp_path / replica / "2025" / "crawl 1.warc").write_bytes(content)
    east_trees, west_trees = (
        fixity.build_trees(
            warc.read_archives(spark, {replica: str(tmp_path / replica)})
        )
        for replica in ("east", "west")
    )
    report = (
        fixity.audit(east_trees.union(west_trees), ["east", "west"])
        .orderBy("replica")
        .collect()
    )
    assert [(row.archive, row.status, row.target_uri) for row in report] == [
        ("2025/crawl 1.warc", "intact", None),
        ("2025/crawl 1.warc", "bad digest", "http://site.example/4"),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_large_header(pack):
    uri = "http://site.example/" + "x" * 70_000
    notes = "Note: made up\r\n" * 1000
    record = f"WARC/1.1\r\nWARC-Target-URI: {uri}\r\n{notes}Content-Length: 2\r\n\r\nhi\r\n\r\n"
    [segment] = warc._iter_segments(pack(record.encode()))
    assert (segment.condition, segment.target_uri) == ("sound", uri)


def test_unterminated_header_is_scanned_once():
    start_time = time.thread_time()
    assert [
        segment.condition for segment in warc._iter_segments(b"WARC/1.1\r\n" * 200_000)
    ] == ["unreadable"]
    assert time.thread_time() - start_time < 5


def test_merkle_tree_audit_matches_record_by_record_comparison(spark, records):
    rng = random.Random(1)

    def corrupt_randomly(parts):
        return [flip_bit(part, 900) if rng.random() < 0.05 else part for part in parts]

    replica_pairs = {
        f"file {n}": (east := corrupt_randomly(records[:60]), corrupt_randomly(east))
        for n in range(8)
    }
    rows = [
        (n, replica, b"".join(parts))
        for n in replica_pairs
        for replica, parts in zip("ew", replica_pairs[n])
    ]
    archives_df = spark.createDataFrame(rows, ARCHIVES_SCHEMA).withColumn(
        "digest", F.lit(1)
    )
    report = fixity.audit(fixity.build_trees(archives_df), "ew").collect()

    offsets = [sum(map(len, records[:count])) for count in range(60)]
    for name, (east, west) in replica_pairs.items():
        assert collect_findings(report, name) == {
            (replica, "shared damage" if east[i] == west[i] else "bad digest", offset)
            for replica, parts in zip("ew", (east, west))
            for i, offset in enumerate(offsets)
            if parts[i] != records[i]
        }
        nodes = {
            offset: hashlib.sha256(part).hexdigest()
            for offset, part in zip(offsets, east)
        }
        for width in fixity.RANGE_BYTES:
            ranges = groupby(nodes.items(), lambda node: node[0] - node[0] % width)
            nodes = {
                start: sha256(",".join(f"{o}:{d}" for o, d in children))
                for start, children in ranges
            }
        assert {row.root for row in report if row[:2] == (name, "e")} == {nodes[0]}
    assert {row.status for row in report} >= {"shared damage", "bad digest"}


def test_empty_input_returns_empty_report(spark):
    archives_df = spark.createDataFrame(
        [], f"{ARCHIVES_SCHEMA}, offset INT, digest INT"
    )
    assert fixity.audit(fixity.build_trees(archives_df), ["a", "b"]).count() == 0
