"""Persist graph node and edge tables as Parquet, and read published graphs back.

Layout of one stored graph under `root`:

    root/<Table>/attempt-<id>/    one Parquet dataset per write attempt
    root/_published/              the data folders of every table

A published table may list several folders: a graph that extends another
one (an append) lists the base graph's folders plus its own, so appending
never copies what is already stored.

A table counts as written only when an attempt folder holds the `_SUCCESS`
marker Spark writes at job commit, and the graph is visible to readers only
once `_published` is written, after all tables.
A restarted write keeps committed tables and writes the others to new
attempt folders, so nothing is written twice and no reader sees a partial
table.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from graphload.model import INVOICE_GRAPH, Graph, GraphSchema


POINTER_SCHEMA = "table STRING, path STRING"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Spark-written dataset at `path` completed: its `_SUCCESS` marker is written
    at job commit.  Resolving the path runs no job."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_pointer(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Table name to data folders, from a small pointer dataset (one row per folder)."""
    out: dict[str, list[str]] = {}
    for row in spark.read.schema(POINTER_SCHEMA).json(path).collect():
        out.setdefault(row["table"], []).append(row["path"])
    return {k: sorted(v) for k, v in out.items()}


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and `path` as it names it."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def write_pointer(spark: SparkSession, path: str, entries: dict[str, list[str]]) -> None:
    """Write the pointer beside its place and move it there once complete, so a stop in between
    leaves no half-written pointer in the way of the next run."""
    rows = [(k, p) for k, paths in sorted(entries.items()) for p in paths]
    beside = f"{path}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(rows, POINTER_SCHEMA).coalesce(1).write.mode("errorifexists").json(beside)
    files, written = _file_system(spark, beside)
    _, place = _file_system(spark, path)
    if files.exists(place) or not files.rename(written, place):
        raise FileExistsError(f"{path} was written by another run")


def table_names(schema: GraphSchema) -> list[str]:
    return [*schema.nodes, *schema.edges]


def graph_tables(graph: Graph) -> dict[str, DataFrame]:
    return {**graph.nodes, **graph.edges}


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder under `folder` whose write completed, if any."""
    files, markers = _file_system(spark, f"{folder}/attempt-*/_SUCCESS")
    done = sorted(str(f.getPath().getParent().toString()) for f in files.globStatus(markers) or [])
    return done[0] if done else None


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write `df` to a new attempt folder under `folder`; return its path."""
    path = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_apart(df: DataFrame, flag: str, folder: str) -> dict[bool, str]:
    """Write `df` to a new attempt folder under `folder` in one pass, its rows apart by the boolean column
    `flag`; return the data folder of each value."""
    spark, path = df.sparkSession, f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    parts = {value: f"{path}/{flag}={str(value).lower()}" for value in (False, True)}
    for part in parts.values():
        files, place = _file_system(spark, part)
        if not files.exists(place):
            spark.createDataFrame([], df.drop(flag).schema).write.parquet(part)
    return parts


def committed_tables(spark: SparkSession, root: str, schema: GraphSchema = INVOICE_GRAPH) -> dict[str, list[str]]:
    """Tables of `root` whose write completed before, with their data folders."""
    done = {}
    for name in table_names(schema):
        path = committed_attempt(spark, f"{root}/{name}")
        if path:
            done[name] = [path]
    return done


def is_published(spark: SparkSession, root: str) -> bool:
    return _exists(spark, f"{root}/_published")


class StopRequested(RuntimeError):
    """Raised by a test hook to stop a write part-way, as a crash would."""


def write_graph(graph: Graph, root: str, stop_after: str | None = None, base: dict[str, list[str]] | None = None,
                from_stored: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None) -> dict[str, list[str]]:
    """Write every table of `graph` under `root`, then publish.  Restart-safe.

    Returns the published table folders.  With `base` (the folders of a
    published graph) the written tables extend it.  `from_stored` names
    tables that follow from one written before them, with that table's name
    and a function of it, so its rows are not worked out again.  `stop_after` names a
    table after whose commit the write stops, simulating a crash for
    restart tests.
    """
    spark = next(iter(graph.nodes.values())).sparkSession
    if is_published(spark, root):
        return read_pointer(spark, f"{root}/_published")
    done = committed_tables(spark, root, graph.schema)
    for name, df in graph_tables(graph).items():
        if name not in done:
            if name in (from_stored or {}):
                source, made = from_stored[name]
                df = made(spark.read.parquet(*done[source]))
            done[name] = [write_attempt(df, f"{root}/{name}")]
        if stop_after == name:
            raise StopRequested(f"stopped after writing {name}")
    published = {n: [*(base or {}).get(n, []), *paths] for n, paths in done.items()}
    write_pointer(spark, f"{root}/_published", published)
    return published


def published_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    if not is_published(spark, root):
        raise FileNotFoundError(f"no published graph at {root}")
    return read_pointer(spark, f"{root}/_published")


def write_schema(spark: SparkSession, schema: GraphSchema, path: str) -> None:
    """Keep a declared or derived schema as one line of JSON in a new folder."""
    spark.createDataFrame([(schema.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def read_schema(spark: SparkSession, path: str) -> GraphSchema:
    return GraphSchema.from_json(spark.read.text(path).first()[0])


def read_graph(spark: SparkSession, root: str, schema: GraphSchema = INVOICE_GRAPH) -> Graph:
    """Read a published graph; an unpublished one is refused."""
    if not is_published(spark, root):
        raise FileNotFoundError(f"no published graph at {root}")
    folders = read_pointer(spark, f"{root}/_published")
    nodes = {n: spark.read.schema(t.table_schema).parquet(*folders[n]) for n, t in schema.nodes.items()}
    edges = {n: spark.read.schema(t.table_schema).parquet(*folders[n]) for n, t in schema.edges.items()}
    return Graph(schema, nodes, edges)
