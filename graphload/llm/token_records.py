"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record file is a run of frames, all numbers little-endian: the payload's length (8 bytes), the
masked checksum of those 8 bytes (4), the payload, the masked checksum of the payload (4).  A
payload is one document's token ids, 2 bytes each if the vocabulary allows it, else 4.  Beside every record file lies an index file with
one fixed-size entry per record (`INDEX`), so a reader can fetch records in any order.  Checksums
are CRC-32, rotated and offset so that a checksum stored inside data does not check itself.

Files are in ascending order of document id: every task writes one range of ids.  A task that runs
twice writes a second file under a new name; only the files listed in the manifest count.

Defined results for odd input: a null or empty text gives just the end id; documents without an id
come last; repeated ids are ordered by text; an empty table gives an empty manifest.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphload.llm.common import staged
from graphload.session import scratch_dir

INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("n_tokens", "<u8")])
MASK_DELTA = 0xA282EAD8
#: Words whose ids a worker remembers before it lets go of those not met since the last time.
REMEMBERED = 700_000

MANIFEST = "part int, records string, index string, width int, n_docs long, n_tokens long"
ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked(head)), payload, struct.pack("<I", masked(payload))))


def read_frame(stream) -> bytes:
    """The payload at the stream's position; ValueError if a checksum fails."""
    head = stream.read(8)
    check = stream.read(4)
    if len(check) < 4 or struct.unpack("<I", check)[0] != masked(head):
        raise ValueError("damaged record length")
    payload = stream.read(struct.unpack("<Q", head)[0])
    if struct.pack("<I", masked(payload)) != stream.read(4):
        raise ValueError("damaged record")
    return payload


def open_folder(uri: str):
    """(file system, path) of a folder that executors share."""
    from pyarrow import fs

    if "://" not in uri:
        uri = re.sub(r"^file:", "", uri)
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


class Encoder(dict):
    """Token ids of texts as bytes, remembering each word.

    Byte-level BPE never joins a word with the white space after it, so a text can be encoded word
    by word wherever a single space or line feed stands between two other characters.  A word is
    remembered with the one before it.
    """

    double_space = re.compile(r"\s\s")
    single_space = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.punctuation: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # A letter and the punctuation after it are never one token.
            core = word.rstrip(string.punctuation)
            if core != word and core and core[-1].isalpha():
                ids = self[core] + self.marks(word[len(core):])
            else:
                ids = self.whole(word if word[:1] == "\n" else " " + word)
        self[word] = ids
        return ids

    def marks(self, text: str) -> bytes:
        if text not in self.punctuation:
            self.punctuation[text] = self.whole(text)
        return self.punctuation[text]

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return self.whole(text)
        if self.double_space.search(text):
            first, *words = self.single_space.split(text)
        else:
            first, *words = text.replace("\n", " \n").split(" ")
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
            self.punctuation.clear()
        return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, words))


@functools.lru_cache(1)
def encoder_for(path: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(path)


def write_records(
    docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Writes every document's ids and returns the manifest: one row per record file, in id order.

    `tokenizer` is the path of a tokenizer file present on every executor.  `folder` must be new
    and shared by all executors; without it, one under the shared checkpoint folder is used.
    """
    folder = folder or scratch_dir(docs.sparkSession, "token-records")
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, entries, offset, out = encoder_for(tokenizer), [], 0, None
        end = end_id.to_bytes(encoder.width, "little")
        files, path = open_folder(folder)
        name = f"{path}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        for batch in batches:
            if out is None:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{name}.records")
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                payload = encoder.encode(value.as_py() or "") + end
                out.write(framed := frame(payload))
                entries.append((key or 0, key is not None, offset, len(payload) // encoder.width))
                offset += len(framed)
        if out is not None:
            out.close()
            index = np.array(entries, INDEX)
            with files.open_output_stream(f"{name}.index") as stream:
                stream.write(index.tobytes())
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "records": f"{name}.records", "index": f"{name}.index",
                "width": encoder.width, "n_docs": len(index), "n_tokens": int(index["n_tokens"].sum())}], schema=_MANIFEST)

    order = [F.col(doc_id).asc_nulls_last(), F.col(text).asc_nulls_first()]
    # Ranges are cut by a text's beginning, so that whole texts are not sampled.
    ranges = [order[0], F.substring(text, 1, 32).asc_nulls_first()]
    ordered = docs.select(F.col(doc_id).cast("long"), F.col(text)).repartitionByRange(*ranges).sortWithinPartitions(*order)
    return staged(ordered.mapInArrow(write, MANIFEST).withColumn("folder", F.lit(folder)), "records-manifest")


_MANIFEST = pa.schema([("part", pa.int32()), ("records", pa.string()),
                       ("index", pa.string()), ("width", pa.int32()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def read_records(manifest: DataFrame) -> DataFrame:
    """One row per record: doc_id, start (ids of all records before it), n_tokens, ids_crc32.

    Every checksum is verified.
    """
    # One row per file: numbering them in one task is bounded by the number of files.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files = manifest.withColumn("before", before)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = open_folder(row["folder"])
                with store.open_input_stream(row["index"]) as stream:
                    index = np.frombuffer(stream.read(), INDEX)
                with store.open_input_stream(row["records"], buffer_size=1 << 20) as stream:
                    ids = (np.frombuffer(read_frame(stream), f"<u{row['width']}") for _ in range(len(index)))
                    checks = np.fromiter((zlib.crc32(x.astype("<u4").tobytes()) for x in ids), np.int64, len(index))
                lengths = index["n_tokens"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(index["doc_id"], mask=index["has_id"] == 0),
                    pa.array(row["before"] + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(checks),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, manifest.count()), "records").mapInArrow(read, ROWS)


def read_one(folder: str, records: str, width: int, offset: int) -> np.ndarray:
    """The token ids of the record at `offset`, for readers that follow a shuffled index."""
    store, _ = open_folder(folder)
    with store.open_input_file(records) as stream:
        stream.seek(offset)
        return np.frombuffer(read_frame(stream), f"<u{width}")
