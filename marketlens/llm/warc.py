"""WARC 1.1 archives of web pages, written by tasks and read back as a stream.

Every record is a gzip member of its own, so a reader can start at any record.
The reader feeds compressed blocks to zlib as they arrive, takes the record by
its content length, and checks its digests.  Pages with equal payloads of at
least ``least`` bytes are stored once, as the response of the largest page id;
the others are revisit records that refer to it.

Nulls and odd input: a null payload is empty; a null address becomes an address
made from the page id; a null page id is kept and never serves as the original
of others; repeated rows are separate records; an empty table gives no file;
other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table, open_input, open_output
from marketlens.llm.joins import join_spread

#: Compressed bytes after which a task begins a new archive, as the format's guidelines advise.
FILE_BYTES = 1_000_000_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:x-page:"
_END = b"\r\n\r\n"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 captured_at: str) -> bytes:
    """One record, uncompressed.  ``digest`` is the payload's SHA-1 in hex."""
    name = f"<{_RECORD}{'' if page_id is None else page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{_END.decode()}"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=-._~") if url else name[1:-1],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": _sha1(block),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_RECORD}{refers_to}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {k.lower(): v.strip() for k, v in pairs}


def read_records(stream, block_bytes: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a gzipped archive, in order.

    Raises ``ValueError`` for a cut file, a wrong content length or a digest that doesn't fit.
    """
    data = stream.read(block_bytes)
    while data:
        member, record = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not data and not (data := stream.read(block_bytes)):
                raise ValueError("the archive ends within a record")
            record += member.decompress(data)
            data = member.unused_data
        head, _, rest = bytes(record).partition(_END)
        fields = _fields(head)
        length = int(fields["content-length"])
        if not head.startswith(b"WARC/") or rest[length:] != _END:
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its content length")
        block = rest[:length]
        if fields.get("warc-block-digest", _sha1(block)) != _sha1(block):
            raise ValueError(f"record {fields['warc-record-id']} does not match its block digest")
        yield fields, block
        data = data or stream.read(block_bytes)


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_RECORD)
    return int(number) if number else None


def page_of(fields: dict[str, str], block: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page id, payload bytes, payload digest in hex, record type, page referred to) of a record.

    A response's payload is checked against its digest; a revisit has only the HTTP header of it.
    """
    http, _, payload = block.partition(_END)
    kind, digest = fields["warc-type"], fields["warc-payload-digest"]
    size = int(_fields(http)["content-length"])
    if kind == "response" and (len(payload) != size or _sha1(payload) != digest):
        raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
    plain = base64.b32decode(digest.removeprefix("sha1:")).hex()
    return _page_id(fields["warc-record-id"]), size, plain, kind, _page_id(fields.get("warc-refers-to"))


def with_originals(pages: DataFrame, least: int) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest`` and, for a repeated payload, ``refers_to``.

    Only ids and digests meet by digest; the pages themselves are shuffled by their id.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    keys = pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull()).select("page_id", "digest")
    originals = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n"))
    originals = originals.where("_n > 1").drop("_n")
    revisits = join_spread(keys, originals, "digest", spread_by="page_id").where("page_id != refers_to")
    return pages.join(revisits.select("page_id", "digest", "refers_to").distinct(), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, least: int = 1000,
                   captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns one row per file."""

    def write(batches):
        part, name, stream, n = TaskContext.get().partitionId(), None, None, 0

        def closed():
            stream.close()
            return pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch.column(k) for k in range(5))):
                if stream is None:
                    name, stream = open_output(f"{folder}/warc", f"{part:06d}", ".warc.gz")
                member = zlib.compressobj(wbits=31)
                record = record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(),
                                      refers_to.as_py(), captured_at)
                stream.write(member.compress(record) + member.flush())
                n += 1
                if stream.tell() >= FILE_BYTES:
                    yield closed()
                    stream, n = None, 0
        if stream is not None:
            yield closed()

    rows = with_originals(pages, least).select("page_id", "url", "html", "digest", "refers_to")
    return commit_table(rows.mapInArrow(write, "file string, n_records long"), f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives in ``manifest``, digests verified."""
    kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with open_input(f"{folder}/warc", name) as stream:
                    for fields, block in read_records(stream):
                        rows.append(page_of(fields, block))
                        if len(rows) == 10_000:
                            yield table(rows)
                            rows = []
                if rows:
                    yield table(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # A task per file: the rows here are tiny, their files are not.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
