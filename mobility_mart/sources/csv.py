"""Read headerless CSV extracts as string columns, from files or from a table of raw lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.schemas import Extract
from mobility_mart.sources.multiline import has_large_file, read_row_texts

# Matches a double-quoted field. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Fields use double quotes, with embedded quotes escaped by a backslash.

    ``multiline`` allows line breaks inside quoted fields and requires LF line endings. Multiline
    files larger than the session's split size need extra passes to find record boundaries.
    Parsing of malformed quoting is undefined and may differ between large and small files.
    """

    separator: str = ","
    multiline: bool = False

    @property
    def options(self) -> dict[str, str]:
        options = {"sep": self.separator, "header": "false", "mode": "PERMISSIVE"}
        if self.multiline:
            options |= {"multiLine": "true", "lineSep": "\n"}
        return options


PLAIN_CSV = CsvDialect()


def read_extract(
    spark: SparkSession,
    source_dir: str,
    extract: Extract,
    dialect: CsvDialect = PLAIN_CSV,
) -> DataFrame:
    """Read ``<source_dir>/<extract>.csv``, a file or a directory of part files, as raw strings.

    Empty fields become null and short rows are padded. Extra fields and blank lines are dropped.
    """
    path = f"{source_dir}/{extract.file_name}"
    if dialect.multiline and has_large_file(spark, path):
        rows = read_row_texts(spark, path, dialect.separator)
        return rows.select(split_line("text", extract, dialect).alias("fields")).select(
            "fields.*"
        )
    return spark.read.schema(extract.bronze_schema).options(**dialect.options).csv(path)


def split_line(
    line: Column | str, extract: Extract, dialect: CsvDialect = PLAIN_CSV
) -> Column:
    """Parse a CSV line into a struct of string fields, consistent with :func:`read_extract`."""
    return F.from_csv(line, extract.bronze_schema.simpleString(), dialect.options)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def count_fields(line: Column | str) -> Column:
    """Count the fields in a raw line, before it is padded or truncated to fit the schema."""
    return F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD, ""), F.lit(",")) + 1


def extract_from_lines(lines: DataFrame, extract: Extract) -> DataFrame:
    """Parse one extract into string columns from a table of ``file_name`` and ``line_text``."""
    extract_lines = lines.filter(
        (F.col("file_name") == extract.file_name) & ~is_blank("line_text")
    )
    return extract_lines.select(
        split_line("line_text", extract).alias("fields")
    ).select("fields.*")
