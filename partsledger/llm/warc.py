"""Writing web pages as Zstandard-compressed WARC archives and reading such archives back.

An archive is a skippable frame with a compression dictionary, then one Zstandard frame per record.
The dictionary is trained on the archive's own first records, so short records compress well and an
archive can be read by itself. A page whose payload was archived before becomes a revisit record
that refers to the first response.

Archives are written and read by tasks, through the file system that the folder's address names.
The written table of archives lists those of successful tasks only; what a lost or repeated task
left behind is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize, new_folder

#: First bytes of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: First bytes of an ordinary Zstandard frame; a dictionary may be stored compressed.
FRAME_MAGIC = 0xFD2FB528
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # the pages carry no fetch time
ARCHIVES = "path string, records long, bytes long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def record_id(page_id: int | None) -> str:
    """The page's id as a record id; a set 65th bit stands for NULL."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def format_record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """A response record, or a revisit record (HTTP headers only) if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # White space and control characters would end the header line.
        head.append("WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else quote(c) for c in url))
    if revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return first, {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """The record as a row of ``RECORDS``; ValueError if its headers, lengths or digest are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    kind = fields.get("warc-type")
    if not gap or not version.startswith("WARC/1.") or kind not in ("response", "revisit"):
        raise ValueError("not a WARC response or revisit record")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the block's length is not its Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(_fields(http)[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload does not match its length or digest")
    refers_to = page_of(fields["warc-refers-to"]) if kind == "revisit" else None
    return (page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), length, digest, kind, refers_to,
            payload if kind == "response" else None)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for records like ``samples``; empty if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterator[bytes], archive_bytes: int, sample_bytes: int = 1 << 20,
                  dictionary_bytes: int = 1 << 14) -> tuple[int, int]:
    """Writes records until the archive has ``archive_bytes``; returns its records and bytes.

    The dictionary is trained on the records in the first ``sample_bytes``.
    """
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= sample_bytes:
            break
    trained = train_dictionary(first, dictionary_bytes)
    written, n = out.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained), 0
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    while first or written < archive_bytes:
        record = first.pop(0) if first else next(records, None)
        if record is None:
            break
        written, n = written + out.write(packer.compress(record)), n + 1
    return n, written


def read_frames(file, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The content of each record's frame, after the dictionary from the leading skippable frame."""
    data, trained = file.read(8), b""
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_MAGIC:
        length = struct.unpack("<II", data)[1]
        trained, data = file.read(length), b""
        if len(trained) != length:
            raise ValueError("the archive ends in its dictionary")
        if trained[:4] == struct.pack("<I", FRAME_MAGIC):
            trained = zstandard.ZstdDecompressor().decompress(trained)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    while data := data or file.read(chunk):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(chunk)
        yield b"".join(parts)


def _store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop address; ``file:/x`` and ``/x`` are local."""
    if address.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """page_id, url, payload, digest and ``refers_to``: of pages with equal payloads of at least
    ``least_bytes``, the one with the smallest id is the response that the others refer to. A NULL
    html is an empty payload. Rows that repeat a page's id and payload are all responses."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = materialize(pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                           .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                           .where("first < last").drop("last"), "repeated-payloads")
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first"))
        .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 1 << 28) -> DataFrame:
    """Writes ``pages`` (see ``with_revisits``) as archives in ``folder``; one row for each archive."""
    def write(batches):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in zip(*(batch[c] for c in batch.columns)))
        records = (format_record(None if pd.isna(page) else int(page), url, payload, digest,
                                 None if pd.isna(first) else int(first)) for page, url, payload, digest, first in rows)
        for record in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}") as out:
                # Unlike a generator, chain leaves the other records open for the next archive.
                made = write_archive(out, chain([record], records), archive_bytes)
            yield pd.DataFrame([(f"{folder}/{name}", *made)], columns=["path", "records", "bytes"])

    # Ids travel as text: as numbers, a column with a NULL would become floating point.
    texts = pages.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return materialize(texts.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, ARCHIVES),
                       "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, one task for each archive."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches):
        for path in (path for batch in batches for path in batch["path"]):
            store, name = _store(path)
            with store.open_input_stream(name) as file:
                rows, held = [], 0
                for n, frame in enumerate(read_frames(file)):
                    try:
                        row = parse_record(frame)
                    except (ValueError, KeyError) as error:
                        raise ValueError(f"{path}, record {n}: {error}") from error
                    rows.append(row if with_payload else (*row[:-1], None))
                    held += len(frame) if with_payload else 100
                    if held > 1 << 24:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every web page in the shared folder and reads the records back."""
    pages = with_revisits(corpus_table(spark, folder, "pages"))
    return read_archives(write_archives(pages, new_folder(spark, "warc")), with_payload=False).drop("payload")
