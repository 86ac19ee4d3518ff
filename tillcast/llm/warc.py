"""Build WARC records (ISO 28500) and index WARC archives, uncompressed or gzipped per record."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import tasks
from tillcast.sources import files

RECORD_SCHEMA = (
    "archive STRING, replica STRING, offset BIGINT, length BIGINT, digest STRING, "
    "condition STRING, record_id STRING, target_uri STRING"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + rb"|WARC/1\.")
_RECORD_END = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?P<fields>(?:[^\r\n]++\r\n)*+)(?P<blank>\r\n)?"
)
# A chunk decompresses to at most about 1,000 times its size.
_CHUNK_BYTES = 1 << 14


def resource_record(
    uri: Column, date: Column, content_type: Column, body: Column
) -> Column:
    """Serialize ``body`` as a WARC record. Nulls become empty; URI line breaks become spaces."""
    body = F.coalesce(body.cast("binary"), F.lit(b""))
    digest = F.sha2(body, 256)
    id_hash = F.md5(F.concat_ws(" ", uri, date, digest))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": F.translate(uri, "\r\n", "  "),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), digest),
        "Content-Type": content_type,
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = (
        F.concat_ws(" ", F.lit(f"{field}:"), value) for field, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), body, F.lit(_RECORD_END))


def read_archives(spark: SparkSession, replicas: dict[str, str]) -> DataFrame:
    """Read each replica's WARC files as rows of ``replica``, ``archive`` and ``content``.

    ``replicas`` maps names to root directories, and ``archive`` is the path relative to the root.
    A task loads a whole file, which Spark limits to 2 GB; the standard recommends 1 GB files.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )

    def read_replica(replica: str, root: str) -> DataFrame:
        rel_path = F.substring(
            "path", len(files.absolute(spark, root).rstrip("/")) + 2, 1 << 16
        )
        columns = F.lit(replica).alias("replica"), rel_path.alias("archive"), "content"
        return reader.load(root).select(*columns)

    return reduce(
        lambda acc, df: acc.union(df), map(read_replica, replicas, replicas.values())
    )


def index_records(archives: DataFrame) -> DataFrame:
    """Split each ``content`` into segments with an ``offset``, ``length`` and SHA-256 ``digest``.

    Every byte belongs to exactly one segment. ``condition`` is ``sound`` for a valid record,
    ``bad digest`` if the block doesn't match the digest in its header, and ``unreadable`` for
    unparseable bytes up to the next recognizable record. A null or empty file yields one ``empty``
    segment of length 0. Headers and records may be of any size, and gzipped blocks are verified
    during decompression. Other columns of ``archives`` are ignored.
    """
    columns = (F.col(name).cast("string") for name in ("archive", "replica"))
    return tasks.map_blocks(
        archives.select(*columns, F.col("content").cast("binary")),
        _index,
        RECORD_SCHEMA,
    )


class _Segment(NamedTuple):
    offset: int
    length: int
    condition: str
    record_id: str | None = None
    target_uri: str | None = None


def _index(
    names: pa.Array, replicas: pa.Array, contents: pa.Array
) -> Iterator[tasks.Columns]:
    for name, replica, content in zip(names, replicas, contents):
        data = content.as_py() or b""
        segments = list(_iter_segments(data)) or [_Segment(0, 0, "empty")]
        columns = dict(zip(_Segment._fields, map(list, zip(*segments))))
        view = memoryview(data)
        digests = [
            hashlib.sha256(view[pos : pos + size]).hexdigest()
            for pos, size, *_ in segments
        ]
        labels = {"archive": name, "replica": replica}
        yield columns | {"digest": digests} | {
            k: pa.repeat(v, len(digests)) for k, v in labels.items()
        }


def _iter_segments(data: bytes) -> Iterator[_Segment]:
    prev_end = offset = skip_until = 0
    while match := _RECORD_START_PATTERN.search(data, offset):
        record = None
        if match[0] == _GZIP_MAGIC:
            record = _read_gzip_member(data, match.start())
        elif match.start() >= skip_until and (
            header := _HEADER_PATTERN.match(data, match.start())
        ):
            # Skip later matches inside this header: they would share its end and length field.
            record = _read_record(data, header)
            skip_until = header.end()
        if not record:
            offset = match.end()
            continue
        if record.offset > prev_end:
            yield _Segment(prev_end, record.offset - prev_end, "unreadable")
        yield record
        prev_end = offset = record.offset + record.length
    if prev_end < len(data):
        yield _Segment(prev_end, len(data) - prev_end, "unreadable")


class _Header:
    """A record's header ``fields``, with incremental verification of its block digest."""

    def __init__(self, fields: dict[str, str], end: int) -> None:
        self.fields = fields
        self.end = end
        self.block_length = int(fields["content-length"])
        algorithm, _, self._stated = (
            fields.get("warc-block-digest", "").lower().partition(":")
        )
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._hash = hashlib.new(algorithm) if is_supported else None

    def take(self, chunk: memoryview) -> None:
        if self._hash:
            self._hash.update(chunk)

    def stretch(self, offset: int, end: int) -> _Segment:
        identifiers = self.fields.get("warc-record-id"), self.fields.get(
            "warc-target-uri"
        )
        condition = "sound" if self._digest_holds() else "bad digest"
        return _Segment(offset, end - offset, condition, *identifiers)

    def _digest_holds(self) -> bool:
        """Verify the hex or Base32 digest. A missing digest or unsupported algorithm passes."""
        if not self._hash:
            return True
        digest = self._hash.digest()
        encodings = digest.hex(), b32encode(digest).decode().lower().rstrip("=")
        return self._stated.rstrip("=") in encodings


def _read_header(header_match: re.Match | None) -> _Header | None:
    if not (header_match and header_match["blank"]):
        return None
    text = header_match["fields"].decode(errors="replace")
    lines = (line.partition(":") for line in text.split("\r\n"))
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return _Header(fields, header_match.end())


def _read_record(data: bytes, header_match: re.Match) -> _Segment | None:
    if not (header := _read_header(header_match)):
        return None
    end = header.end + header.block_length
    if not data.startswith(_RECORD_END, end):
        return None
    header.take(memoryview(data)[header.end : end])
    return header.stretch(header_match.start(), end + len(_RECORD_END))


def _read_gzip_member(data: bytes, offset: int) -> _Segment | None:
    decompressor, end = zlib.decompressobj(wbits=31), offset

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal end
        while not decompressor.eof and end < len(data):
            start, end = end, min(end + _CHUNK_BYTES, len(data))
            yield decompressor.decompress(data[start:end])

    try:
        header = _read_record_chunks(decompress_chunks())
    except zlib.error:
        return None
    if not (header and decompressor.eof):
        return None
    return header.stretch(offset, end - len(decompressor.unused_data))


def _read_record_chunks(pieces: Iterable[bytes]) -> _Header | None:
    """Parse a chunked record and hash its whole block. Return its header, or None if malformed."""
    pieces, buffer = iter(pieces), bytearray()
    for chunk in pieces:
        search_start = max(len(buffer) - len(_RECORD_END), 0)
        buffer += chunk
        if buffer.find(_RECORD_END, search_start) >= 0 or not b"WARC/".startswith(
            buffer[:5]
        ):
            break
    if not (header := _read_header(_HEADER_PATTERN.match(buffer))):
        return None
    remaining, trailer = header.block_length, b""
    for chunk in chain([memoryview(buffer)[header.end :]], map(memoryview, pieces)):
        header.take(chunk[:remaining])
        trailer += chunk[remaining : remaining + len(_RECORD_END) - len(trailer)]
        remaining = max(remaining - len(chunk), 0)
    return header if trailer == _RECORD_END else None
