"""Delivered CSV files stored as physical text lines, parsed into raw sales records.

A delivery's file is its lines in ``line_no`` order, each followed by a line
feed. Parsing is CSV with a header record, comma separators and ``"`` as quote
and (doubled) escape; quoted fields may span lines. An unquoted empty field
is NULL and a quoted empty field is empty text; nothing is trimmed or typed.

Everything runs as Spark built-ins:

* a line ends a record exactly when the running count of quote characters
  in its file is even, so records are found by a running sum per file;
* each record's lines are joined back (a record is a few lines);
* fields are tokenised with one regular expression, and a record whose
  tokens do not cover its whole text, or whose field count is not 50, is
  malformed.

Running sums are taken inside blocks of lines and carried from block to block
in a small table, so one large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.model import RAW_COLUMNS, ROW_ID
from petmart.operators.ordering import prefix_sum

# One CSV field and the comma before it (a record gets one more in front, so that
# an empty first field is matched too): a quoted field with doubled quotes inside,
# or an unquoted run without commas or quotes. Possessive quantifiers keep the
# matcher linear on fields of many kilobytes.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
FIELD_COUNT = len(RAW_COLUMNS)
#: Lines, or records, of a file that one task counts through.
BLOCK_LINES = 100_000


FILE = ("file_name", "arrived_at")
BLOCK = (*FILE, "_block")


def _with_block(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    return lines.withColumn("_block", F.floor(F.col("line_no") / block_lines))


def _first_blocks(lines: DataFrame) -> DataFrame:
    """The first deliveries' lines with their ``_block``, each block in one task.

    Which blocks are wanted is told to the tasks that hold them, and later steps
    work in the same blocks, so whole lines are sent only once.
    """
    lines = _with_block(lines)
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    wanted = lines.select(*BLOCK).distinct().join(first, list(FILE), "left_semi")
    return lines.repartition(*BLOCK).dropDuplicates([*BLOCK, "line_no"]).join(wanted, list(BLOCK), "left_semi")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest delivery; later deliveries are ignored.

    Exact repeats of a (file_name, arrived_at, line_no) line are copies and
    kept once.
    """
    return _first_blocks(lines).select(*lines.columns)


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per CSV record of each file: file_name, arrived_at, record_index (0 = header),
    first_line, text."""
    return _block_records(_with_block(lines, block_lines))


def _block_records(lines: DataFrame) -> DataFrame:
    file, block = list(FILE), list(BLOCK)
    in_block = Window.partitionBy(*block).orderBy("line_no")
    quotes = F.coalesce(F.length("line") - F.length(F.regexp_replace("line", '"', "")), F.lit(0))
    counted = lines.withColumn("_quotes", F.sum(quotes).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    # How many records end in a block depends on whether it starts inside quotes.
    earlier = Window.partitionBy(*file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counted.groupBy(*block)
              .agg(F.max("_quotes").alias("_total"), F.count_if(F.col("_quotes") % 2 == 0).alias("_even"),
                   F.count_if(F.col("_quotes") % 2 == 1).alias("_odd"))
              .withColumn("_open", F.coalesce(F.sum("_total").over(earlier), F.lit(0)) % 2)
              .withColumn("_ends", F.when(F.col("_open") == 0, F.col("_even")).otherwise(F.col("_odd")))
              .withColumn("_before", F.coalesce(F.sum("_ends").over(earlier), F.lit(0)))
              .select(*block, "_open", "_before"))
    marked = (counted.join(starts, block)
              .withColumn("_end", ((F.col("_quotes") + F.col("_open")) % 2 == 0).cast("int"))
              .withColumn("record_index", F.col("_before") + F.coalesce(
                  F.sum("_end").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    grouped = marked.groupBy("file_name", "arrived_at", "record_index").agg(
        F.min("line_no").alias("first_line"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    return grouped.select("file_name", "arrived_at", "record_index", "first_line",
                          F.array_join(F.col("_lines.line"), "\n").alias("text"))


def tokenise(recs: DataFrame) -> DataFrame:
    """Add ``fields`` (array of raw values, NULL for unquoted empty) and ``field_count``
    (-1 when the text is not a well-formed CSV record)."""
    pattern = F.lit(FIELD_PATTERN)
    text = F.concat(F.lit(","), F.col("text"))
    tokens = F.regexp_extract_all(text, pattern, 1)
    whole = F.length(F.array_join(F.regexp_extract_all(text, pattern, 0), "")) == F.length(text)
    fields = F.transform(tokens, lambda t: (
        F.when(t.startswith('"'), F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"'))
        .when(t == "", F.lit(None).cast("string"))
        .otherwise(t)))
    return recs.withColumns({"fields": fields,
                             "field_count": F.when(whole, F.size(tokens)).otherwise(F.lit(-1))})


def parsed_records(lines: DataFrame) -> DataFrame:
    """Data records (headers skipped) of each file's first delivery, tokenised.

    Columns: file_name, arrived_at, record_no (1-based among the file's data
    records, malformed ones counted), first_line, text, fields, field_count,
    well_formed.
    """
    recs = tokenise(_block_records(_first_blocks(lines)))
    return (recs.where(F.col("record_index") > 0)
            .withColumn("record_no", F.col("record_index").cast("bigint"))
            .withColumn("well_formed", F.col("field_count") == FIELD_COUNT)
            .drop("record_index"))


def as_raw_columns(parsed: DataFrame) -> list:
    return [F.col("fields")[i].alias(c) for i, c in enumerate(RAW_COLUMNS)]


def number_records(loaded: DataFrame, block_records: int = BLOCK_LINES) -> DataFrame:
    """Add source_row_id = 1..N by file_name (binary order), then record order.

    Each block of a file's records is numbered by itself and shifted by the
    number of records in earlier blocks and files.
    """
    block = ["file_name", "_block"]
    loaded = loaded.withColumn("_block", F.floor(F.col("record_no") / block_records))
    counts = loaded.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_sum(counts, block, "_n", "_offset").select(*block, "_offset")
    local = F.row_number().over(Window.partitionBy(*block).orderBy("record_no"))
    return (loaded.withColumn("_local", local).join(offsets, block)
            .withColumn(ROW_ID, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_local", "_offset", "_block"))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed records as (raw table of the well-formed, quarantine of the others).

    The raw table has source_row_id and the 50 raw text columns; the
    quarantine has file_name, first_line, record_no, field_count and the raw text.
    """
    good = number_records(parsed.where(F.col("well_formed")))
    raw = good.select(ROW_ID, *as_raw_columns(good))
    bad = parsed.where(~F.col("well_formed")).select(
        "file_name", "first_line", "record_no", "field_count", F.col("text").alias("raw_text"))
    return raw, bad
