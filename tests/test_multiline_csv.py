"""Tests that large multiline CSV files are read in splits that respect record boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from mobility_mart.schemas import STATIONS
from mobility_mart.sources.csv import CsvDialect, read_extract
from tests.compare import assert_same_rows, collect_rows

# Synthetic fields, some deliberately malformed. Commas are replaced with the separator under test.
FIELDS = [
    *[
        "",
        " ",
        "plain",
        "żółć",
        '5" bolt',
        "back\\",
        "#1",
        "return\r",
        '""',
        '"a,b"',
        '"a"b',
    ],
    *[
        '"\n"',
        '"\n\n\n"',
        '"a\r\nb"',
        '",\n,"',
        '"\\"\n\\""',
        '"a\\\\"',
        '"a\\\\\n"',
        '"a\\\nb"',
    ],
    *['"a" ', ' "a', '"a""b"', '"' + "1,2,3,4\n" * 40 + '"'],
]


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.mark.parametrize(
    "separator, written, split_bytes",
    [(",", ",", 150), ("||", "||", 900), ("\\t", "\t", 900)],
)
def test_split_read_matches_whole_file_read(
    session, tmp_path, separator, written, split_bytes
):
    rng = random.Random(separator)
    folder = tmp_path / STATIONS.file_name
    folder.mkdir()
    for name, ending in [("a", "\n"), ("b c", ""), ("d", '\n1,"cut\noff')]:
        rows = [",".join(rng.choices(FIELDS, k=rng.randrange(6))) for _ in range(60)]
        (folder / name).write_bytes(
            ("\n".join(rows) + ending).replace(",", written).encode()
        )
    dialect = CsvDialect(separator, multiline=True)
    reader = session.read.schema(STATIONS.bronze_schema).options(**dialect.options)
    expected = collect_rows(reader.csv(str(folder)))

    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert_same_rows(
        collect_rows(read_extract(session, str(tmp_path), STATIONS, dialect)), expected
    )


@pytest.mark.parametrize("field", ["Quay", '"Quay"', '"Quay\nEast"'])
def test_large_file_is_split_across_partitions(session, tmp_path, field):
    n_rows = 4_000
    (tmp_path / STATIONS.file_name).write_text(
        "".join(f"{i},{field},1,2\n" for i in range(n_rows))
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)

    df = read_extract(session, str(tmp_path), STATIONS, CsvDialect(multiline=True))
    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    expected = [(str(i), field.strip('"'), "1", "2") for i in range(n_rows)]
    assert_same_rows([row[:-1] for row in rows], expected)
    partition_ids = [row[-1] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < n_rows / 4
