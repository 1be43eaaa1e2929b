"""Lines of legacy files, decoded once at the scan.

A line table has one row per physical line: ``file_dir``, ``file_name``,
``line_no`` (1-based) and the line's bytes ``raw`` without the line break.  This
is what ``spark.read.text`` with ``_metadata`` gives for a folder of files, kept
as bytes so that a legacy charset is decoded exactly once, before splitting (a
Windows-31J trail byte can equal ``|`` or ``\\``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.functions.text import name_matches

WINDOWS_31J = "windows-31j"
EOF_CHAR = "\x1a"

# File kinds of the legacy extracts, as (literal prefix, case-insensitive pattern).
I34 = ("I34", r"^I34_.*\.csv$")
I34_ANY = ("I34", r"^I34_")
R05 = ("R05", r"^R05[A-Z][0-9]{4}\.csv$")
R05_ANY = ("R05", r"^R05")
R27 = ("R27", r"^R27_([0-9]{6}|[0-9]{4})\.csv$")
R27_ANY = ("R27", r"^R27")
K11 = ("K11", r"^K11[A-Z][0-9]{4}\.dat$")
K11_ANY = ("K11", r"^K11")
M041 = ("M041", r"^M041[0-9]{6}\.csv\z")


def case_insensitive_glob(pattern: str) -> str:
    """A file-name glob that matches regardless of letter case, for
    ``pathGlobFilter`` (which compares case-sensitively): ``i34_*.csv``
    becomes ``[iI]34_*.[cC][sS][vV]``."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in pattern)


def allow_legacy_charsets(spark: SparkSession) -> None:
    """Let ``decode`` use Java charsets such as Windows-31J and replace
    malformed bytes with U+FFFD instead of failing the task."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def of_kind(lines: DataFrame, kind: tuple[str, str]) -> DataFrame:
    """Lines of files whose name matches a kind, ignoring case."""
    prefix, pattern = kind
    return lines.filter(name_matches(F.col("file_name"), prefix, pattern))


def of_kinds(lines: DataFrame, *kinds: tuple[str, str]) -> DataFrame:
    cond = None
    for prefix, pattern in kinds:
        c = name_matches(F.col("file_name"), prefix, pattern)
        cond = c if cond is None else cond | c
    return lines.filter(cond)


def decode_lines(lines: DataFrame, charset: str = WINDOWS_31J, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``raw`` into ``line`` and add ``file_path`` (folder + name).

    Each malformed byte sequence becomes U+FFFD; the rest of the line is kept.
    """
    allow_legacy_charsets(lines.sparkSession)
    return lines.select(
        F.concat(F.col("file_dir"), F.col("file_name")).alias("file_path"),
        "file_dir",
        "file_name",
        "line_no",
        F.decode(F.col("raw"), charset).alias("line"),
        *keep,
    )


def is_eof_line(line: Column) -> Column:
    """True for a line holding the DOS end-of-file byte 0x1A.  The byte is never
    a trail byte in Windows-31J or UTF-8, so testing the decoded text is exact."""
    return line.contains(EOF_CHAR)


def drop_eof_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines containing 0x1A; blank lines are kept."""
    return lines.filter(~is_eof_line(F.col(line_col)))


def is_eof_raw(raw: Column) -> Column:
    """True for raw line bytes holding 0x1A (tested before decoding)."""
    return raw.contains(F.lit(bytearray(EOF_CHAR.encode("ascii"))))


def drop_eof_raw(lines: DataFrame) -> DataFrame:
    """Drop raw lines holding 0x1A, so that jobs which only count or number
    lines never decode them."""
    return lines.filter(~is_eof_raw(F.col("raw")))


def read_kind(lines: DataFrame, kind: tuple[str, str], charset: str = WINDOWS_31J) -> DataFrame:
    """Decoded lines of one file kind without end-of-file lines."""
    return decode_lines(drop_eof_raw(of_kind(lines, kind)), charset)


def file_paths(lines: DataFrame, *kinds: tuple[str, str]) -> DataFrame:
    """The distinct paths of the files that ``lines`` come from, of some kinds or all, with or without rows to load."""
    return (of_kinds(lines, *kinds) if kinds else lines).select(F.concat("file_dir", "file_name").alias("file_path")).distinct()


def raw_line_table(files: DataFrame, base: str) -> DataFrame:
    """A line table from raw text rows carrying ``raw``, ``_path`` (the file's
    full path), ``file_name``, ``_block`` (the split's start offset) and
    ``_pos`` (a position increasing through each task's rows).

    ``file_dir`` is the file's folder relative to ``base`` (``""`` for files
    directly in it).  Lines are numbered per file in physical order by a
    skew-safe numbering over (split, position), so a file split over many
    tasks keeps its order.
    """
    from kiroku.operators.ordering import number_within

    rel = F.expr(f"substring(_path, {len(base) + 1}, length(_path) - {len(base)} - length(file_name))")
    staged = files.withColumn("file_dir", F.when(F.col("_path").startswith(base), rel).otherwise(
        F.expr("substring(_path, 1, length(_path) - length(file_name))")
    ))
    numbered = number_within(staged, ["_path"], "_pos", out="line_no", block_col="_block")
    return numbered.select("file_dir", "file_name", "line_no", "raw")


def _raw_columns() -> list[Column]:
    return [
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    ]


def read_text_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """A line table from a folder tree of text files, read as bytes.

    Spark's text reader keeps each line's bytes as they are, so any
    ASCII-compatible charset is decoded later, once.  ``file_dir`` is
    relative to ``root``; ``glob`` filters file names (see
    ``case_insensitive_glob``).
    """
    from kiroku.tables import qualified

    r = spark.read.option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    df = r.text(root).select(*_raw_columns(), F.monotonically_increasing_id().alias("_pos"))
    return raw_line_table(df, qualified(spark, root).rstrip("/") + "/")


def text_file_stream(spark: SparkSession, root: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Text files arriving under ``root`` as a stream of raw lines with their
    file metadata; ``raw_line_table`` numbers them inside each micro-batch
    (a file is never split across micro-batches)."""
    r = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(root).select(*_raw_columns())
