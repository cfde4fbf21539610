"""Exported trace documents stored as JSON files under a root folder.

Every file below ``root`` (any depth) holds one trace document, or one per
line. Its path below the root becomes ``export_path``, so traces keep the
identity they have in the trace store, and the result has the same columns
as the parquet table of exported traces. Spark packs small files into even tasks.
Documents that share a file are told apart by a checksum of their line.

``write_trace_files`` lays out the rows of such a table as files. An ``export_path`` may be
any text, of any length, with blanks, slashes or no characters at all, so the folders of its file
spell it in letters that every file system takes; ``read_trace_files(..., spelled=True)`` gives it back.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracemill.functions.columns import whole_json
from tracemill.schemas import TRACE_SCHEMA

_NAME_CHARS = 200       # file systems take names of up to 255 bytes
_SHELVES = 512          # folders right below the root of written trace files; each is listed by one task
_WRITERS = 128
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def path_below(file_path: Column, root: str) -> Column:
    """The path of a file below ``root``, from the URI that Spark reports for it."""
    # url_decode takes + for a blank, which it is not in a path
    path = F.url_decode(F.replace(F.regexp_replace(file_path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*", "/"),
                                  F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root) + 2))


def _uri(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()


def root_path(spark: SparkSession, root: str) -> str:
    """The absolute path of a folder, without scheme, host and slash at the end."""
    return _uri(spark, root).getPath().rstrip("/")


def on_disk(spark: SparkSession, root: str) -> bool:
    """Whether a folder lies on a local or mounted disk."""
    return _uri(spark, root).getScheme() == "file"


def spell_path(export_path: Column) -> Column:
    """Any text in letters, digits and ``._-~``: bytes other than those become ``~`` and two hexadecimal digits."""
    return F.translate(F.replace(F.url_encode(export_path), F.lit("+"), F.lit("%20")), "%*", "~!")


def read_spelled_path(folders: Column) -> Column:
    """The text that the folder names of a written trace file spell."""
    pieces = F.regexp_extract_all(folders, F.lit(r"(?:^|/)n\d+=p([^/]*)"), F.lit(1))
    return F.url_decode(F.translate(F.array_join(pieces, ""), "~!", "%*"))


def _write_documents(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each (folder, document) as a file in its folder below ``root``; returns how many there were."""
        for batch in batches:
            for folder, document in zip(batch.column("folder").to_pylist(), batch.column("document").to_pylist()):
                path = f"{root}/{folder}"
                os.makedirs(path, exist_ok=True)
                # a task may run twice: so a file gets its name when it is whole
                with open(part := f"{path}/_{uuid.uuid4().hex}", "w", encoding="utf-8", newline="") as f:
                    f.write(document + "\n")
                os.replace(part, f"{path}/trace.json")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    return run


def write_trace_files(traces: DataFrame, root: str) -> None:
    """Write each trace (one row per ``export_path``) as a JSON document in its own file; null fields are left out.

    The files are dealt over shelves, which are listed one by one later, whatever the number of traces. ``root``
    must not exist yet and appears when all files are written. On a disk the tasks write the files themselves, since
    Spark's writer may start a process for each file there, to set its mode. Elsewhere Spark's writer makes
    them; each shelf is written by one task, so that whole shelves are moved to ``root``.
    """
    spark = traces.sparkSession
    spelled = spell_path(F.col("export_path"))
    longest = traces.agg(F.max(F.length(spelled))).first()[0] or 0
    names = [f"n{k}" for k in range(longest // _NAME_CHARS + 1)]
    pieces = [F.concat(F.lit("p"), F.substring(spelled, k * _NAME_CHARS + 1, _NAME_CHARS)).alias(n)
              for k, n in enumerate(names)]
    shelf = F.pmod(F.xxhash64(spelled), F.lit(_SHELVES)).alias("shelf")
    if not on_disk(spark, root):
        traces.select(shelf, *pieces, *TRACE_SCHEMA.fieldNames()).repartition(_WRITERS, "shelf").write.mode(
            "error").options(**_TIMES).partitionBy("shelf", *names).json(root)
        return
    path = root_path(spark, root)
    if os.path.lexists(path):
        raise FileExistsError(f"{path} exists already")
    os.makedirs(unfinished := f"{os.path.dirname(path)}/_{uuid.uuid4().hex}")
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{n}="), c) for n, c in zip(["shelf", *names], [shelf, *pieces])])
    traces.select(folder.alias("folder"), F.to_json(F.struct(*TRACE_SCHEMA.fieldNames()), _TIMES).alias("document")).mapInArrow(
        _write_documents(unfinished), "files long").write.format("noop").mode("overwrite").save()
    os.rename(unfinished, path)


def read_trace_files(spark: SparkSession, root: str, multi_line: bool = True, spelled: bool = False) -> DataFrame:
    """All trace documents under ``root``, read with an explicit schema, with their file paths.

    A file that is not valid JSON yields a row with NULL trace fields and its
    raw text in ``corrupt_record``; such a trace is later rejected instead of failing the job. Spark passes over files without any bytes.
    ``spelled`` tells that ``write_trace_files`` wrote the files.
    """
    schema = StructType([*TRACE_SCHEMA.fields, StructField("corrupt_record", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt_record", **_TIMES}
    path = path_below(F.col("_metadata.file_path"), root_path(spark, root))
    if spelled:
        path = read_spelled_path(path)
    texts = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=multi_line)
    if not multi_line:
        texts = texts.where(F.trim("value") != "")
        path = F.concat(path, F.lit("#"), F.sha2("value", 256))
    read = texts.select(path.alias("export_path"), "value", F.from_json(F.expr(whole_json("value")), schema, options).alias("trace"))
    bad = F.coalesce(F.col("trace.corrupt_record"), F.when(F.expr(whole_json("value")).isNull(), F.col("value")))
    return read.select("export_path", *[f"trace.{name}" for name in TRACE_SCHEMA.fieldNames()], bad.alias("corrupt_record"))
