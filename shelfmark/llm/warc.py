"""WARC archives: write pages as records, and read archives back even where they are damaged.

Every record is written as a gzip member of its own; members with many records
are read as well. The reader checks each record (the
gzip checksum, the header, the declared length and the payload digest). After a
failed check it goes on at the damaged record's declared end if a record begins
there, so a page that quotes a record gives none. Otherwise it searches for the
next gzip member that opens with a WARC version line, or the next version line
with a header field below it. It reports the bytes it skipped. Files are read through a window that holds one
member, or one uncompressed record, at a time. Any file system that Arrow opens by URI will do.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import materialize
from shelfmark.session import work_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
RECORD_START = re.compile(rb"WARC/1\.\d\r\n[\w-]{1,64}:")
LONGEST_START = 80
READ_BYTES = 1 << 20
HEADER_BYTES = 1 << 16
RECORD = ("archive string, start long, stop long, record_type string, record_id string, refers_to string, "
          "target_uri string, payload binary, payload_bytes long, payload_digest string, problem string")


def write_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A gzip member with a response record, or a revisit record of ``refers_to``, which leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{record_id}>",
              "WARC-Date": date, "WARC-Target-URI": quote(uri or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:record:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _record_size(head: bytes) -> int | None:
    """Bytes of a record from its header to the line ends after its block.

    None if the header gives no usable length, or was cut off by the start of another record.
    """
    length = _fields(head).get("content-length", "")
    whole = re.fullmatch("[0-9]{1,18}", length) and not RECORD_START.search(head, 1)
    return len(head) + 4 + int(length) + 4 if whole else None


def _record(data: bytes) -> dict:
    """The parts of one whole record; raises ValueError if a check fails."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields, size = _fields(head), _record_size(head)
    if not data.startswith(VERSION_LINE) or not found or size is None:
        raise ValueError("bad record header")
    if len(data) != size or not data.endswith(b"\r\n\r\n"):
        raise ValueError("length differs from the header")
    block, kind = rest[:-4], fields.get("warc-type")
    named = lambda key: re.sub(r"^<urn:record:|^<|>$", "", fields[key]) if key in fields else None
    digest = fields.get("warc-payload-digest", "").partition(":")
    payload, size = block, len(block)
    if "msgtype=response" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            length = _fields(http).get("content-length", "0")
            if not re.fullmatch("[0-9]{1,18}", length):
                raise ValueError("bad length of the revisited payload")
            payload, size = None, int(length)
    if payload is not None and digest[0] == "sha256" and hashlib.sha256(payload).hexdigest() != digest[2]:
        raise ValueError("payload digest differs")
    return {"record_type": kind, "record_id": named("warc-record-id"), "refers_to": named("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload": payload, "payload_bytes": size,
            "payload_digest": digest[2] or None}


def _member(source, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        read = source.read_at(READ_BYTES, at)
        if not read:
            raise ValueError("archive ends within a record")
        try:
            parts.append(unpacker.decompress(read))
        except zlib.error as error:
            raise ValueError("damaged gzip member") from error
        at += len(read)
        if len(parts) == 1 and not VERSION_LINE.startswith(parts[0][:7]):
            raise ValueError("no WARC record in the gzip member")
    return b"".join(parts), at - len(unpacker.unused_data)


def _split(data: bytes) -> Iterator[dict]:
    """The records in a gzip member's content; a row with ``problem`` for every part that holds none."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        stop = at + ((_record_size(data[at:end]) if end >= 0 else None) or len(data))
        try:
            row = _record(data[at:stop]) | {"problem": None}
        except ValueError as error:
            row = {"problem": str(error)}
            if stop != len(data) and not RECORD_START.match(data, stop):
                following = RECORD_START.search(data, at + 1)
                stop = following.start() if following else len(data)
        yield row
        at = stop


def _plain(source, start: int) -> tuple[int | None, bool]:
    """Where the uncompressed record at ``start`` should end, if its header says so, and whether it opens as one."""
    read = bytearray(source.read_at(HEADER_BYTES, start))
    seen = 0
    opens = read.startswith(VERSION_LINE)
    while opens and read.find(b"\r\n\r\n", seen) < 0:
        seen = len(read) - 3
        more = source.read_at(HEADER_BYTES, start + len(read))
        if not more:
            break
        read += more
    head, found, _ = bytes(read).partition(b"\r\n\r\n")
    size = _record_size(head) if found else None
    return None if size is None else start + size, opens


def _next_start(source, after: int) -> int:
    """Where the next readable record may begin; the archive's size if nowhere."""
    at, size = after, source.size()
    while at < size:
        window = source.read_at(READ_BYTES, at)
        for match in re.finditer(re.escape(GZIP_MAGIC) + b"|" + RECORD_START.pattern, window):
            start = at + match.start()
            if match[0] != GZIP_MAGIC:
                return start
            try:
                if zlib.decompressobj(31).decompress(source.read_at(512, start), 7) == VERSION_LINE:
                    return start
            except zlib.error:
                pass
        if at + len(window) >= size:
            break
        at += len(window) - LONGEST_START
    return size


def salvage(source) -> Iterator[dict]:
    """Records of an open archive in order; a row with ``problem`` for every skipped range of bytes."""
    at, size = 0, source.size()
    while at < size:
        declared = None
        try:
            if source.read_at(3, at) == GZIP_MAGIC:
                data, stop = _member(source, at)
                rows = _split(data)
            else:
                declared, opens = _plain(source, at)
                if not opens or declared is None:
                    raise ValueError("bad record header")
                if declared > size:
                    raise ValueError("archive ends within a record")
                rows, stop = [_record(source.read_at(declared - at, at)) | {"problem": None}], declared
        except ValueError as error:
            rows = [{"problem": str(error)}]
            whole = declared is not None and (
                declared == size or declared < size and RECORD_START.match(source.read_at(LONGEST_START, declared)))
            stop = declared if whole else _next_start(source, at + 1)
        for row in rows:
            yield row | {"start": at, "stop": stop}
        at = stop


def write_archives(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 28, folder: str | None = None) -> DataFrame:
    """Write one record per page and return the list of archives, (archive, records).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it. A NULL payload
    is an empty one. Ids should be unique: repeated rows each get a record, and
    rows with the revisited id are all responses. Archives go to a fresh folder
    under the shared working folder unless ``folder`` names one. A task that is
    run again writes new files, and only those of finished tasks are listed. An
    empty table gives no archives.
    """
    folder = folder or work_dir(pages.sparkSession, "warc")
    content = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    keyed = materialize(pages.where(F.length(content) >= revisit_bytes)
                        .select(F.col(id_col).alias("id"), F.sha2(content, 256).alias("digest")), "digests")
    firsts = keyed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = materialize(keyed.join(firsts, "digest").where("id > first")
                           .select("id", "first").distinct(), "revisits")
    records = (pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), content.alias("payload"))
               .join(revisits, "id", "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, out, count = "", None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "payload", "first"))):
                record_id, uri, payload, first = (x.as_py() for x in row)
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(write_record(str(record_id), uri, payload, None if first is None else str(first), date))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])

    return materialize(records.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose URIs are in the column ``archive``.

    A range of bytes that holds no readable record gives a row with ``problem``
    set, ``start`` and ``stop`` saying where it lies, and no record columns.
    """
    types = {f.split()[0]: {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]
             for f in RECORD.split(", ")}
    schema = pa.schema(list(types.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = pa.fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with files.open_input_file(path) as source:
                    for row in salvage(source):
                        rows.append(row | {"archive": archive})
                        held += len(row.get("payload") or b"")
                        if held > 1 << 23 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    count = max(1, archives.count())
    return archives.select("archive").repartition(count).mapInArrow(read, RECORD)
