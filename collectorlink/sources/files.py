"""Delimited raw files, gzipped claim dumps and atomic publishing.

Readers bind columns by the header's names, never by position: the header
is read first, every field is loaded as text, and typed columns are cast by
name, so reordered or extended files load correctly and unknown columns pass
through as text.  Lines with more fields than the header are found whatever
the surplus fields hold; the strict reader rejects them, the tolerant one skips
and counts them.  Short lines are padded with nulls.

Quoted line breaks are part of the text, and large files are read in many tasks
nonetheless (see ``records``).  Parsed rows are kept in the shared checkpoint folder,
unless the session has none or the caller stores them itself.

Folder helpers use the Hadoop file-system API of the session, so the same
code works on local disk and on cluster storage.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectorlink.session import has_checkpoint_root, stored
from collectorlink.sources.records import read_records

MALFORMED = "_malformed"
# Written behind the last field of a malformed line to find where its fields end.
END_MARK = "\u0002"
# Read marker for a quoted empty field; an unquoted empty field reads as null.
# The writer emits empty strings quoted and nulls as nothing, so text
# survives a write and read unchanged.
EMPTY_MARK = "\u0001"

# Options that keep text exactly as written: no trimming, doubled quotes.
TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class MalformedFileError(ValueError):
    """Lines with more fields than the header."""


@dataclass
class DelimitedRead:
    """Rows of a delimited read and the number of over-long lines skipped."""

    rows: DataFrame
    skipped_lines: int


def header_columns(spark: SparkSession, path: str, sep: str, **options) -> list[str]:
    """Column names from the header line (reads one line)."""
    return spark.read.options(**TEXT_OPTIONS, **options).csv(path, sep=sep, header=True).columns


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    columns: list[str] | None = None,
    types: dict[str, str] | None = None,
    strict: bool = True,
    null_value: str = "",
    keep: bool = True,
) -> DelimitedRead:
    """Read a delimited file with header, binding by name.

    ``columns`` selects a subset; ``types`` casts columns by name (the rest
    stay text).  ``strict`` raises on over-long lines; otherwise they are
    skipped and counted.  Without ``keep``, the rows are parsed whenever they are
    used, which suits a caller that writes them once.
    """
    names = header_columns(spark, path, sep, nullValue=null_value)
    wanted, types = columns if columns is not None else names, types or {}
    missing = [c for c in wanted if c not in names]
    if missing:
        raise ValueError(f"{path}: columns not in header: {missing}")
    opts = dict(TEXT_OPTIONS, sep=sep, nullValue=null_value, emptyValue=EMPTY_MARK)
    schema = ", ".join(f"`{c}` string" for c in names + [MALFORMED])
    parsed = F.from_csv("value", schema, dict(opts, mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED))
    records = read_records(spark, path, sep)

    def typed_rows(records: DataFrame) -> DataFrame:
        raw = records.select(parsed.alias("fields")).select("fields.*")
        return raw.select(*[_typed(c, types.get(c)) for c in wanted], F.coalesce(_over_long(names, opts), F.lit(False)).alias(MALFORMED))

    if keep and has_checkpoint_root(spark):
        typed = suspects = stored(typed_rows(records), "delimited")
    else:
        # only lines with a separator for each name can have more fields than names
        separators = F.length("value") - F.length(F.replace("value", F.lit(sep), F.lit("")))
        typed, suspects = typed_rows(records), typed_rows(records.filter(separators >= len(names) * len(sep)))
    skipped = suspects.filter(MALFORMED).count()
    if skipped and strict:
        raise MalformedFileError(f"{path}: {skipped} lines have more fields than the header")
    return DelimitedRead(rows=typed.filter(~F.col(MALFORMED)).drop(MALFORMED), skipped_lines=skipped)


def _over_long(names: list[str], opts: dict[str, str]) -> F.Column:
    """True for a line with more fields than ``names``.

    Spark keeps the text of lines with too few or too many fields.  In a short
    line, a mark written behind the last field is still among the named ones.
    """
    line = F.col(MALFORMED)
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv(F.concat(line, F.lit(opts["sep"] + END_MARK)), schema, opts)
    is_short = F.col(f"`{names[-1]}`").isNull() & F.to_csv(fields, opts).contains(END_MARK)
    return line.isNotNull() & ~is_short


def _typed(name: str, type_name: str | None) -> F.Column:
    """A text column with empty-field markers restored, cast by name.

    Text that does not read as the type (junk in a numeric column) becomes
    null rather than failing the load.
    """
    c = F.col(f"`{name}`").cast("string")
    text = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
    return (text.try_cast(type_name) if type_name else text).alias(name)


def read_text_table(spark: SparkSession, path: str, sep: str = ",", columns: list[str] | None = None, **options) -> DataFrame:
    """A delimited file with header as text columns; empty strings and line breaks are kept.

    With ``columns``, the files aren't searched for their names first; a file with another header is refused.
    """
    schema = ", ".join(f"`{c}` string" for c in columns) if columns else None
    options = dict(TEXT_OPTIONS, emptyValue=EMPTY_MARK, multiLine="true", enforceSchema="false", **options)
    raw = spark.read.options(**options).csv(path, schema, sep=sep, header=True)
    return raw.select(*[_typed(c, None) for c in raw.columns])


def read_tsv(spark: SparkSession, path: str, columns: list[str] | None = None, **kw) -> DataFrame:
    """Strict tab-separated scan with header."""
    return read_delimited(spark, path, "\t", columns, strict=True, **kw).rows


def read_tsv_tolerant(spark: SparkSession, path: str, columns: list[str] | None = None, **kw) -> DelimitedRead:
    """Tab-separated scan that skips and counts over-long lines."""
    return read_delimited(spark, path, "\t", columns, strict=False, **kw)


def read_claims(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Comma-separated claim triples with header; gzip is chosen by extension.

    A gzipped file is read by one task, so the rows of a single file are spread
    over ``partitions`` tasks (the session's shuffle partitions by default) before
    any further work.  They are dealt by value, which needs no sorting.
    """
    df = read_text_table(spark, path).select("Subject", "Predicate", "Object")
    if partitions is None and len(df.inputFiles()) > 1:
        return df
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "Subject", "Predicate", "Object")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated person profiles with header."""
    return read_text_table(spark, path).select("ORCID", "wikidata", "Family", "Given")


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    compression: str | None = None,
    null_value: str = "",
    mode: str = "overwrite",
    rows_per_file: int | None = None,
) -> None:
    """Delimited sink with header that keeps text exactly (quotes as needed).

    A gzipped file is read by one task; ``rows_per_file`` bounds its size.
    """
    w = df.write.mode(mode).options(**TEXT_OPTIONS, nullValue=null_value)
    if compression:
        w = w.option("compression", compression)
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    w.csv(path, sep=sep, header=True)


def write_tsv(df: DataFrame, path: str, **kw) -> None:
    write_delimited(df, path, "\t", **kw)


def write_claims(df: DataFrame, path: str) -> None:
    """Gzipped comma-separated claims with header."""
    write_delimited(df, path, ",", compression="gzip")


# --- folders -------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder Spark finished writing carries its ``_SUCCESS`` marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def state_of(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files in a folder; another one as soon as any file changes."""
    fs, p = _fs(spark, path)
    found, each = [], fs.listFiles(p, True)
    while each.hasNext():
        status = each.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:32]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place (atomic on HDFS and local disk).

    An existing target is refused: moving onto it would put the folder inside.
    """
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"{dst} exists")
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def latest_complete_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest complete ``v=NNNNNN`` folder of a versioned table, if any."""
    done = [d for d in list_dirs(spark, table_path) if d.startswith("v=") and is_complete(spark, f"{table_path}/{d}")]
    return f"{table_path}/{done[-1]}" if done else None


def next_version_path(spark: SparkSession, table_path: str) -> str:
    versions = [int(d[2:]) for d in list_dirs(spark, table_path) if d.startswith("v=") and d[2:].isdigit()]
    return f"{table_path}/v={(max(versions) + 1 if versions else 0):06d}"
