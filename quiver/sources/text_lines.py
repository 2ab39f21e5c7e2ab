"""Parsing raw text example files (CSV and LIBSVM), one row per line.

Input is a DataFrame of (file_path, line_no, text). ``read_text_files``
builds one from files on disk; the tables carry the same shape directly.
All parsing is done with Spark's string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A decimal number as written in example files: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
INTEGER = r"[+-]?\d+"

# Field counts of the dense CSV layouts, for n features.
LAYOUTS = {
    "label_last": lambda n: n + 1,   # n features, then an integer label
    "label_first": lambda n: n + 1,  # a (float) label, then n features
    "header_id": lambda n: n + 2,    # an id column to drop, n features, target last
}


def read_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_path, line_no, text) for every line of the matching files.

    Tasks read parts of files. A first pass counts the lines of every part;
    with those before it added up, each line gets its number in the file, so
    a file may be larger than any task's memory. Lines end with \\n only; a
    line break at the end of a file begins no further line.
    """
    lines = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    parts = lines.groupBy("file_path", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbers = parts.select("file_path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(numbers, ["file_path", "part"]).select(
        "file_path", (F.col("at") + F.col("shift")).alias("line_no"), "text")


def select_files(lines: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Lines of files under ``folder`` with the given suffix; a file listed
    twice (same path and line numbers) keeps one copy of each line."""
    picked = lines.where(F.col("file_path").startswith(folder) & F.col("file_path").endswith(suffix))
    return picked.dropDuplicates(["file_path", "line_no"])


def _fields(text: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(text, r"\r$", ""), ","), lambda f: F.trim(f))


def _is_number(c: Column) -> Column:
    return c.rlike(f"^{NUMBER}$")


def parse_dense_csv(lines: DataFrame, layout: str, n: int, fill_empty: bool = False,
                    feature_default: float = 0.0, label_default: float = 0.0) -> DataFrame:
    """Classify each line and parse the accepted ones.

    Adds ``status`` ('ok', 'skip' for blank and header lines, 'reject'),
    ``features array<float>`` and ``label double``. With ``fill_empty``,
    empty fields take the defaults instead of rejecting the line.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown CSV layout {layout!r}")
    width = LAYOUTS[layout](n)
    fields = _fields(F.col("text"))
    blank = F.trim(F.regexp_replace(F.col("text"), r"\r$", "")) == ""
    header = ~F.exists(fields, _is_number)
    if fill_empty:
        fields = F.transform(fields, lambda f: F.when(f == "", F.lit(None)).otherwise(f))
    ok_field = (lambda f: f.isNull() | _is_number(f)) if fill_empty else _is_number
    accepted = (F.size(fields) == width) & F.forall(fields, ok_field)
    status = F.when(blank, "skip").when(header, "skip").when(accepted, "ok").otherwise("reject")
    df = lines.withColumn("_f", fields).withColumn("status", status)

    def num(i, default):
        v = F.element_at("_f", i).cast("double")
        return F.coalesce(v, F.lit(default)) if fill_empty else v

    if layout == "label_last":
        feats = [num(i, feature_default) for i in range(1, n + 1)]
        label = num(n + 1, label_default)
        label = F.when(label < 0, F.ceil(label)).otherwise(F.floor(label)).cast("double")
    elif layout == "label_first":
        feats = [num(i, feature_default) for i in range(2, n + 2)]
        label = num(1, label_default)
        label = F.when(label < 0, F.ceil(label)).otherwise(F.floor(label)).cast("double")
    else:
        feats = [num(i, feature_default) for i in range(2, n + 2)]
        label = num(n + 2, label_default)
    ok = F.col("status") == "ok"
    df = df.withColumn("features", F.when(ok, F.array(*[f.cast("float") for f in feats])))
    df = df.withColumn("label", F.when(ok, label))
    return df.drop("_f")


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """Classify and parse ``label id:value ...`` lines.

    Adds ``status`` ('ok', 'skip' for blank lines, 'reject' when the first
    token is not an integer), ``label bigint``, ``ids array<bigint>`` and
    ``values array<float>``. Ids stay as written: unshifted, unsorted, with
    repeats. Tokens without a colon (or not of the form id:number) add no pair.
    """
    text = F.trim(F.regexp_replace(F.col("text"), r"\r$", ""))
    tokens = F.split(text, " +")
    blank = text == ""
    first = F.element_at(tokens, 1)
    status = F.when(blank, "skip").when(first.rlike(f"^{INTEGER}$"), "ok").otherwise("reject")
    rest = F.expr("slice(_t, 2, greatest(size(_t) - 1, 0))")
    pairs = F.filter(rest, lambda t: t.rlike(rf"^\d+:{NUMBER}$"))
    df = lines.withColumn("_t", tokens).withColumn("status", status)
    ok = F.col("status") == "ok"
    df = df.withColumn("_p", F.when(ok, pairs))
    df = df.select(
        *[c for c in lines.columns], "status",
        F.when(ok, first.cast("bigint")).alias("label"),
        F.transform("_p", lambda t: F.substring_index(t, ":", 1).cast("bigint")).alias("ids"),
        F.transform("_p", lambda t: F.substring_index(t, ":", -1).cast("float")).alias("values"))
    return df
