"""Zip archives: listing their members and reading the CSV member of each.

Spark's file sources cannot open zip archives, so archives are listed with the
``binaryFile`` source (one row per archive) and unpacked inside the task by a
pandas-batched function.  Archives on a mounted file system are opened in place:
only their directory and the wanted member are read, whatever their size.  From
other stores Spark brings the whole archive, at most 2 GB.  Rows stream out of the
member in batches, so an archive is never expanded in memory at once; the text
rows then go through the same typing step as plain CSV files.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.sources.csv import NULL_TOKENS, as_schema, infer_schema, type_text_columns

BATCH_ROWS = 10_000

# The per-file functions below run inside Spark tasks; ship this module's code
# with them so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_scheme(path: str, given: str | list[str]) -> str:
    """Report paths in the form they were given (no ``file:`` prefix for local paths)."""
    givens = [given] if isinstance(given, str) else list(given)
    if path.startswith("file:") and not any(g.startswith("file:") for g in givens):
        return path[len("file:") :]
    return path


def _archives(spark: SparkSession, paths: str | list[str], pattern: str | None) -> DataFrame:
    """(path, content) of every archive; content is null where tasks can open all paths themselves."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(paths)
    stores = {r[0] for r in files.select(F.substring_index("path", ":", 1)).distinct().collect()}
    return files.select("path", "content" if stores - {"file"} else F.lit(None).cast("binary").alias("content"))


def _open_archive(path: str, content: bytes | None) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile("/" + path.removeprefix("file:").lstrip("/") if content is None else io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        raise ValueError(f"{path} is not a zip archive") from exc


def list_archive_members(spark: SparkSession, paths: str | list[str], pattern: str | None = "*.zip") -> DataFrame:
    """``(path, position, member)`` for every member of every archive, in
    directory order; names are kept exactly as stored."""
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("position", T.IntegerType()), T.StructField("member", T.StringType())]
    )
    given = paths

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                shown = _strip_scheme(path, given)
                with _open_archive(shown, content) as zf:
                    names = [i.filename for i in zf.infolist()]
                if names:
                    yield pd.DataFrame(
                        {
                            "path": pd.Series([shown] * len(names), dtype=object),
                            "position": pd.Series(range(len(names)), dtype="int32"),
                            "member": pd.Series(names, dtype=object),
                        }
                    )

    return _archives(spark, paths, pattern).mapInPandas(members, schema)


def first_csv_member(zf: zipfile.ZipFile) -> str | None:
    """The first member, in directory order, whose name ends in ``.csv`` (any case)."""
    for info in zf.infolist():
        if info.filename.lower().endswith(".csv"):
            return info.filename
    return None


def _all_columns(spark: SparkSession, paths: str | list[str], pattern: str | None, encoding: str) -> list[str]:
    """The columns of all archives' first CSV members: those of the first path, then what others add."""

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with _open_archive(path, content) as zf:
                    member = first_csv_member(zf)
                    if member is not None:
                        with zf.open(member) as raw:
                            header = next(csv.reader(io.TextIOWrapper(raw, encoding=encoding, newline="")), [])
                        yield pd.DataFrame({"path": [path], "header": [header]})

    found = _archives(spark, paths, pattern).mapInPandas(headers, "path string, header array<string>")
    layouts = found.groupBy("header").agg(F.min("path").alias("path")).orderBy("path").collect()
    return list(dict.fromkeys(name for layout in layouts for name in layout["header"]))


def zipped_texts(spark: SparkSession, paths: str | list[str], names: list[str] | None = None, pattern: str | None = "*.zip", encoding: str = "utf-8") -> DataFrame:
    """The first CSV member of each archive as text columns, matched by its header.

    With ``names``, every archive must have these columns and every record the header's
    number of fields.  Without, the table has the columns of all archives; an archive that
    lacks one and a record that ends early give nulls.  A record with more fields than its
    header, or an archive without a CSV member, fails the job with an error naming the archive.
    """
    declared = names is not None
    names = names if declared else _all_columns(spark, paths, pattern, encoding)
    given = paths

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                shown = _strip_scheme(path, given)
                with _open_archive(shown, content) as zf:
                    member = first_csv_member(zf)
                    if member is None:
                        raise ValueError(f"archive {shown} holds no CSV member")
                    with zf.open(member) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding=encoding, newline=""))
                        header = next(reader, names if declared else [])
                        absent = [n for n in names if n not in header]
                        if absent and declared:
                            raise ValueError(f"{member} in {shown} has no column {', '.join(absent)}")
                        places = [header.index(n) if n in header else len(header) for n in names]
                        chunk: list[list[str | None]] = []
                        for rec in reader:
                            if not rec:
                                continue
                            if len(rec) > len(header) or declared and len(rec) < len(header):
                                raise ValueError(f"{member} in {shown}, line {reader.line_num}: {len(rec)} fields, not {len(header)}")
                            rec += [None] * (len(header) + 1 - len(rec))
                            chunk.append([rec[i] for i in places])
                            if len(chunk) >= BATCH_ROWS:
                                yield pd.DataFrame(chunk, columns=names, dtype=object)
                                chunk = []
                        if chunk:
                            yield pd.DataFrame(chunk, columns=names, dtype=object)

    return _archives(spark, paths, pattern).mapInPandas(rows, T.StructType([T.StructField(n, T.StringType()) for n in names]))


def read_zipped_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | str | None = None,
    null_tokens=NULL_TOKENS,
    pattern: str | None = "*.zip",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the first CSV member of each archive into the declared schema, or into inferred types without one.

    The member's first line is its header, by which columns are matched.  A header without a
    declared column, or a record whose number of fields differs from the header's, fails the
    job with an error naming the archive.  Without a schema the table has the columns of all
    archives, null where one lacks them.  An archive without a CSV member fails the job.
    """
    schema = None if schema is None else as_schema(schema)
    texts = zipped_texts(spark, paths, schema.names if schema else None, pattern, encoding)
    if not texts.columns:
        raise ValueError(f"no CSV header in the archives of {paths}, and no schema given")
    return type_text_columns(texts, schema or infer_schema(texts, null_tokens), null_tokens)
