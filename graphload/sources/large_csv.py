"""Read one CSV file that is too large for a single task, with line breaks inside quoted fields.

Spark's text source hands out the file's lines in blocks that several tasks read.  Whether a line begins a
record depends on all quotes before it, so a first pass counts lines and quotes per block; from one row per
block follows, for every block, its first line's number and whether it begins inside a quoted field.  A
second pass then cuts the lines into records and writes them under the shared checkpoint folder.  Only the
pieces of records that reach over a block's end are exchanged, at most two per block.

Fields are separated by commas; a field may be quoted, with quotes inside it doubled.  An unquoted empty
field is null, a quoted one is empty text.  Records and lines end with a line feed; every other character
belongs to its field, a carriage return included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.session import scratch_dir

FIELD = re.compile(r'"([^"]*+(?:""[^"]*+)*+)"|([^",]*+)')
BLOCK = "block long, lines long, odd boolean, even_start long, odd_start long"
PIECE = "record long, number long, piece string, whole boolean"
PIECES = pa.schema([("record", pa.int64()), ("number", pa.int64()), ("piece", pa.string()), ("whole", pa.bool_())])


def fields_of(record: str, width: int, line: int) -> list[str | None]:
    """The `width` fields of a record that begins on `line`."""
    found, at = [], 0
    for i in range(width):
        m = FIELD.match(record, at)
        found.append(m[2] or None if m[1] is None else m[1].replace('""', '"'))
        at = m.end() + 1
        if record[m.end() : at] != ("," if i < width - 1 else ""):
            raise ValueError(f"line {line}: not a record of {width} fields")
    return found


def starts_of(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Which lines begin a record, and whether the text after them is inside a quoted field."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
    return np.concatenate([[inside], quotes[:-1]]) % 2 == 0, bool(quotes[-1] % 2)


def block_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its lines, whether its quotes are odd in number, and its last record start if it begins
    outside a quoted field and if it begins inside one (-1: none)."""
    found: dict[int, list] = {}
    for batch in batches:
        for block, lines in by_block(batch):
            n, odd, *last = found.setdefault(block, [0, False, -1, -1])
            starts, after = starts_of(lines, odd)
            for kind, hits in enumerate((np.flatnonzero(starts), np.flatnonzero(~starts))):
                last[kind] = n + int(hits[-1]) if len(hits) else last[kind]
            found[block] = [n + len(lines), after, *last]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("block", "lines", "odd", "even_start", "odd_start"), (b, *f))) for b, f in found.items()],
        schema=pa.schema([("block", pa.int64()), ("lines", pa.int64()), ("odd", pa.bool_()), ("even_start", pa.int64()), ("odd_start", pa.int64())]))


def by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """The lines of a batch, block after block."""
    blocks = batch.column(1).to_numpy()
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
        if b > a:
            yield int(blocks[a]), batch.column(0).slice(a, b - a)


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of the CSV file at `path` under `schema`, in the order of its columns, with `line`, the
    number of the line on which each begins.  The header is line 1 and must name the columns.

    Any record that does not fit the schema fails the read with its line number.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("block"))
    # One row per block of the file.
    places, number, inside, record = {}, 1, False, 1
    for block in sorted(lines.mapInArrow(block_summary, BLOCK).collect(), key=lambda b: b["block"]):
        places[block["block"]] = number, inside, record
        last = block["odd_start"] if inside else block["even_start"]
        record = number + last if last >= 0 else record
        number, inside = number + block["lines"], inside != block["odd"]
    if inside:
        raise ValueError(f"line {record}: a quoted field never ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of records: record, its first line; number, the piece's first line; the text; whether it is whole."""
        block, kept, out = None, [], []

        def close(ended: bool) -> None:
            if kept:
                out.append((record, kept_at, "\n".join(kept), ended and kept_at == record))
                kept.clear()

        for batch in batches:
            for of_block, values in by_block(batch):
                if of_block != block:
                    if kept:
                        close(not quoted)
                    block = of_block
                    at, quoted, record = places[block]
                starts, quoted_after = starts_of(values, quoted)
                for begins, value in zip(starts.tolist(), values.to_pylist()):
                    if begins:
                        close(True)
                        record = at
                    if not kept:
                        kept_at = at
                    kept.append(value)
                    at += 1
                quoted = quoted_after
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, row)) for row in out], schema=PIECES)
            out.clear()
        if kept:
            close(not quoted)
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, row)) for row in out], schema=PIECES)

    folder = scratch_dir(spark, "csv-records")
    lines.mapInArrow(cut, PIECE).write.partitionBy("whole").parquet(folder)
    found = spark.read.schema(PIECE).parquet(folder)
    joined = found.where("NOT whole").groupBy("record").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("number", "piece"))), lambda p: p["piece"]), "\n").alias("piece"))
    records = found.where("whole").select("record", "piece").unionByName(joined)
    names = schema.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*fields_of(text, len(names), line), line) for line, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            if header := next((r for r in rows if r[-1] == 1), None):
                if list(header[:-1]) != names:
                    raise ValueError(f"the header names {list(header[:-1])}, not {names}")
                rows.remove(header)
            columns = list(zip(*rows)) or [()] * (len(names) + 1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in columns[:-1]), pa.array(columns[-1], pa.int64())], names=[*(f"c{i}" for i in range(len(names))), "line"])

    texts = records.mapInArrow(parse, ", ".join([*(f"c{i} string" for i in range(len(names))), "line long"]))
    return texts.select(*[F.col(f"c{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)], "line")
