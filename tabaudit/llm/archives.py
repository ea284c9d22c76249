"""Web archives packaged as ZIP files, read by range without extraction.

An archive holds two stored members: ``archive/data.warc.gz`` with one gzip member per record, and
``indexes/index.cdx`` with each record's place in it.  The reader parses the ZIP's central directory,
ZIP64 included, finds the members, and then fetches single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.session import materialize, run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of neighbouring records that are fetched in one read.
READ_BYTES = 8_000_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` is given."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload)}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member, by the central directory at the end of the file."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        end64 = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = (offset + 30 + local_name + local_extra, unpacked)
        at += 46 + n_name + n_extra + n_comment
    return members


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 0) -> DataFrame:
    """Writes every row as a record, one archive per task, and returns the archives' paths.

    Of rows with equal payloads of at least ``least`` bytes those with the smallest key are responses, and the others
    revisit it.  A null payload is empty; a null key counts as the largest, and rows whose keys are all null are responses.
    ``folder`` must be one that every executor can reach.  A repeated task writes another file; only
    those of tasks that ended well are listed.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    first = pages.where(F.octet_length(body) >= least).groupBy(F.sha1(body).alias("digest")).agg(
        F.min(F.col(key).cast("long")).alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        store.create_dir(root)
        name, index, at, packed, data = f"{uuid.uuid4().hex}.zip", [], 0, None, None
        for batch in batches:
            if packed is None:
                stream = store.open_output_stream(f"{root}/{name}")
                packed = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                data = packed.open(DATA, "w", force_zip64=True)
            for page_id, link, content, refers_to in batch.astype({"page_id": object, "refers_to": object}).itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record = gzip.compress(warc_record(page_id, link, content, payload_digest(content), refers_to), 1, mtime=0)
                data.write(record)
                index.append(f"{at} {len(record)}\n")
                at += len(record)
        if packed is not None:
            data.close()
            packed.writestr(INDEX, "".join(index))
            packed.close()
            stream.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    return materialize(rows.mapInPandas(write, "archive string"), pages.sparkSession, "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in the column ``archive``: headers (a map), url and content.

    First the members and indexes are read, giving stretches of at most READ_BYTES of whole records;
    these are dealt out again, so that one large archive is read by many tasks.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                store, path = file_system(archive)
                with store.open_input_file(path) as file:
                    members = stored_members(file, file.size())
                    start, size = members[INDEX]
                    file.seek(start)
                    places = [tuple(map(int, line.split())) for line in file.read(size).splitlines()]
                stretches: list[list[int]] = []
                for at, length in places:
                    if not stretches or sum(stretches[-1][1:]) + length > READ_BYTES:
                        stretches.append([at + members[DATA][0]])
                    stretches[-1].append(length)
                yield pd.DataFrame({"archive": archive, "start": [s[0] for s in stretches], "lengths": [s[1:] for s in stretches]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, at, lengths in batch.itertuples(index=False):
                store, path = file_system(archive)
                with store.open_input_file(path) as file:
                    file.seek(at)
                    data = memoryview(file.read(int(sum(lengths))))
                rows, done = [], 0
                for length in lengths:
                    headers, content = parse_record(gzip.decompress(data[done:done + length]))
                    rows.append((headers, unquote(headers["WARC-Target-URI"]), content))
                    done += length
                yield pd.DataFrame(rows, columns=["headers", "url", "content"])

    spark = archives.sparkSession
    stretches = archives.mapInPandas(locate, "archive string, start long, lengths array<long>")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stretches.repartition(tasks).mapInPandas(fetch, "headers map<string, string>, url string, content binary")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to archives below the shared folder and describes the records read back from them."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{run_dir(spark, 'warc')}/files")
    header = lambda name: F.col("headers")[name]
    number = lambda name: F.regexp_extract(header(name), "<urn:page:(-?[0-9]+)>", 1)
    identifier = lambda name: F.when(number(name) != "", number(name).cast("long"))
    return read_archives(archives).select(
        identifier("WARC-Record-ID").alias("page_id"), header("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring(header("WARC-Payload-Digest"), 6, 32).alias("payload_digest"), header("WARC-Type").alias("record_type"),
        identifier("WARC-Refers-To").alias("refers_to"))
