"""Parallel reader for large CSV files whose quoted fields may contain newlines.

Spark's CSV reader processes a multiline file in a single task, because a task that starts mid-file
cannot know whether it is inside quotes. This module reads the file as lines, using regular input
splits. Each split computes its final quote state for both possible initial states, which determines
the actual initial state of every split. Only these summaries and the rows that span split
boundaries are shuffled.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name

_SPLIT_KEYS = ["file", "start"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FRAGMENT_SCHEMA = (
    "file string, start long, text string, begins_row boolean, ends_row boolean"
)


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Whether a file at ``path`` exceeds ``spark.sql.files.maxPartitionBytes``. Opens none."""
    files = spark.read.format("binaryFile").load(path)
    return not files.filter(
        F.col("length") > spark._jconf.filesMaxPartitionBytes()
    ).isEmpty()


def read_row_texts(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return the unparsed ``text`` of each CSV row, preserving embedded newlines.

    Every scan must produce the same splits even as executors are added or removed, so the session's
    minimum partition count is pinned. Consume the result before changing the split size.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_MIN_PARTITIONS_SETTING, min_partitions)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.make_valid_utf8("value").alias("text"),
    )
    quote_state_columns = {
        "opens": _ends_in_quotes(F.col("text"), separator),
        "stays_open": _ends_in_quotes(F.concat(F.lit('"'), "text"), separator),
    }
    multiline_splits = F.broadcast(
        _find_multiline_splits(lines.withColumns(quote_state_columns))
    )
    fragments = _merge_lines(
        lines.join(multiline_splits, _SPLIT_KEYS).withColumns(quote_state_columns)
    )
    is_complete_row = F.col("begins_row") & F.col("ends_row")
    row_dfs = [
        lines.join(multiline_splits, _SPLIT_KEYS, "left_anti"),
        fragments.filter(is_complete_row),
        _merge_fragments(fragments.filter(~is_complete_row)),
    ]
    return union_by_name(df.select("text") for df in row_dfs).filter(
        F.col("text") != ""
    )


def _ends_in_quotes(line: Column, separator: str) -> Column:
    """Return whether a line ends inside a quoted field, assuming that it starts a row."""
    # Spark also accepts backslash-escaped separators, such as \t.
    unescaped_separator = separator.encode("latin-1", "backslashreplace").decode(
        "unicode_escape"
    )
    separator_pattern = "".join(rf"\x{{{ord(char):x}}}" for char in unescaped_separator)
    open_quote_pattern = r'"(?:[^"\\]++|\\.)*+'
    # As in Spark's reader, a field is quoted only if its first character is a quote.
    field_pattern = f'(?:{open_quote_pattern}"|(?!"))(?:(?!{separator_pattern}).)*+'
    return line.contains('"') & line.rlike(
        rf"(?s)\A(?:{field_pattern}{separator_pattern})*+{open_quote_pattern}\\?\z"
    )


def _find_multiline_splits(lines: DataFrame) -> DataFrame:
    """Find the splits with multiline rows. ``begins_open`` flags those that start inside quotes.

    A line or split resets the quote state if its final state is independent of its initial state.
    Only the last reset and the toggles that follow it affect the result.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    resets_state = opens == stays_open
    toggles_state = opens & ~stays_open
    numbered_lines = lines.withColumn("line", F.monotonically_increasing_id())
    split_summaries = numbered_lines.groupBy(*_SPLIT_KEYS).agg(
        F.bool_or(opens).alias("has_break"),
        F.max(F.when(resets_state, F.struct("line", "opens"))).alias("settled"),
        F.collect_list(F.when(toggles_state, F.col("line"))).alias("turns"),
    )
    toggles_after_reset = F.filter(
        "turns", lambda line_id: line_id > F.coalesce("settled.line", F.lit(-1))
    )
    is_toggled = F.size(toggles_after_reset) % 2 == 1
    splits = split_summaries.select(
        *_SPLIT_KEYS,
        "has_break",
        (F.coalesce("settled.opens", F.lit(False)) != is_toggled).alias("opens"),
        (F.coalesce("settled.opens", F.lit(True)) != is_toggled).alias("stays_open"),
    )

    file_window = Window.partitionBy("file").orderBy("start")
    last_reset = F.last(
        F.when(resets_state, opens != F.col("turned")), ignorenulls=True
    ).over(file_window)
    return (
        splits.withColumn(
            "turned", F.count_if(toggles_state).over(file_window) % 2 == 1
        )
        .withColumn(
            "ends_open", F.coalesce(last_reset, F.lit(False)) != F.col("turned")
        )
        .withColumn("begins_open", F.lag("ends_open", default=False).over(file_window))
        .filter(F.col("begins_open") | F.col("has_break"))
        .select(*_SPLIT_KEYS, "begins_open")
    )


def _merge_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each row's lines within a split. ``lines`` must still be in scan order."""

    def merge_partition(partition_lines):
        for (file, start, in_quotes), split_lines in groupby(
            partition_lines, key=lambda line: line[:3]
        ):
            buffer, begins_row = [], not in_quotes
            for *_, text, opens, stays_open in split_lines:
                buffer.append(text)
                in_quotes = stays_open if in_quotes else opens
                if not in_quotes:
                    yield file, start, "\n".join(buffer), begins_row, True
                    buffer, begins_row = [], True
            if buffer:
                yield file, start, "\n".join(buffer), begins_row, False

    projected_df = lines.select(
        *_SPLIT_KEYS, "begins_open", "text", "opens", "stays_open"
    )
    fragments_rdd = projected_df.rdd.mapPartitions(merge_partition)
    return lines.sparkSession.createDataFrame(
        fragments_rdd, _FRAGMENT_SCHEMA, verifySchema=False
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble rows that span split boundaries. Each split has at most two such fragments."""
    file_window = Window.partitionBy("file").orderBy("start", "begins_row")
    sorted_fragments = F.array_sort(F.collect_list(F.struct("start", "text")))
    return (
        fragments.withColumn("row", F.count_if("begins_row").over(file_window))
        .groupBy("file", "row")
        .agg(F.array_join(sorted_fragments["text"], "\n").alias("text"))
    )
