"""Synthetic raw tables for tests. All names, addresses and invalid values are fictitious."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.typed import cast_columns
from mobility_mart.schemas import EXTRACTS, PAYMENTS, RIDERS, STATIONS, TRIPS, Extract

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def _text_columns(extract: Extract) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in extract.columns]


_CHANGE_FIELDS = [
    ("update_id", pa.int64()),
    ("changed_at", pa.timestamp("us", "UTC")),
    ("is_deleted", pa.bool_()),
]
SCHEMAS = {
    **{extract.name: pa.schema(_text_columns(extract)) for extract in EXTRACTS},
    "trip_updates": pa.schema(_CHANGE_FIELDS + _text_columns(TRIPS)),
    "rider_updates": pa.schema(_CHANGE_FIELDS + _text_columns(RIDERS)),
    "extract_lines": pa.schema(
        {"line_id": "int64", "file_name": "string", "line_text": "string"}
    ),
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted values are null."""
    for table_name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def typed(spark: SparkSession, extract: Extract, rows: list[dict]) -> DataFrame:
    """Build a typed DataFrame for an extract, including CDC columns for change records."""
    cdc_fields = _CHANGE_FIELDS if rows and "update_id" in rows[0] else []
    table = pa.Table.from_pylist(rows, pa.schema(cdc_fields + _text_columns(extract)))
    return cast_columns(spark.createDataFrame(table), extract)


def trip(trip_id, start, end=None, rider="1", route=("A", "B")) -> dict:
    return dict(
        zip(TRIPS.columns, (trip_id, "classic_bike", start, end, *route, rider))
    )


def payment(payment_id, payment_date, amount, rider="1") -> dict:
    return dict(zip(PAYMENTS.columns, (payment_id, payment_date, amount, rider)))


def make_change(
    update_id: int, changed_at: str, row: dict, is_deleted: bool = False
) -> dict:
    timestamp = datetime.fromisoformat(changed_at).replace(tzinfo=UTC)
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "is_deleted": is_deleted,
        **row,
    }


def csv_line(row: dict, extract: Extract) -> str:
    def escape_field(text: str) -> str:
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    return ",".join(escape_field(row.get(name) or "") for name in extract.columns)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with ties, boundary values, duplicates, nulls and one hot rider key."""
    generator = _EdgeCaseRowGenerator(seed)
    return {
        "riders": generator.many(generator.rider, 50),
        "payments": generator.many(generator.payment, 500),
        "stations": generator.many(generator.station, 30),
        "trips": generator.many(generator.trip, 1200),
        "trip_updates": generator.changes(generator.trip, 300),
        "rider_updates": generator.changes(
            lambda: generator.rider() | {"rider_id": generator.rider_id()}, 200
        ),
        "extract_lines": generator.lines(),
    }


class _EdgeCaseRowGenerator:
    _DAYS = (
        "2020-12-31",
        "2021-01-02",
        "2021-06-30",
        "2021-07-31",
        "2021-08-31",
        "2022-02-01",
    )
    _UNREADABLE = (None, "", "NULL", "02/07/2021", "2021-02-30", "0000-00-00")

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def pick(self, *options):
        return self._random.choice(options)

    def mostly(self, default, *edge_cases):
        return self.pick(*edge_cases) if self._random.random() < 0.12 else default

    def number(self, stop: int) -> int:
        return self._random.randrange(stop)

    def many(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self._random.choices(rows, k=count // 10)

    def changes(self, make_row, count: int) -> list[dict]:
        update_ids = iter(self._random.sample(range(10 * count), count))
        return self.many(
            lambda: make_change(
                next(update_ids), str(self.instant()), make_row(), self.number(5) == 0
            ),
            count,
        )

    def rider_id(self):
        default_id = self.pick("5", str(self.number(45)), str(self.number(45)))
        return self.mostly(default_id, None, "05", "5 ", "")

    def station_id(self):
        default_id = f"S{min(self.number(25), self.number(25))}"
        return self.mostly(default_id, None, "", "s1", "É", "𝒮", "ｚ")

    def instant(self) -> datetime:
        evening = datetime.fromisoformat(self.pick(*self._DAYS)) + timedelta(hours=20)
        return evening + timedelta(
            minutes=15 * self.number(32), seconds=self.mostly(0, 0.5, 30)
        )

    def instant_text(self, timestamp: datetime):
        with_offset = f"{timestamp - timedelta(hours=3):%Y-%m-%dT%H:%M:%S.%f}-03:00"
        variants = (
            f" {timestamp} ",
            f"{timestamp.isoformat()}Z",
            with_offset,
            str(timestamp.date()),
        )
        return self.mostly(str(timestamp), *variants, *self._UNREADABLE)

    def day_text(self, *days: str):
        day = self.pick(*days)
        return self.mostly(
            day, f"{day} 08:00:00", f" {day}\t", day[:7], *self._UNREADABLE
        )

    def rider(self) -> dict:
        values = (
            self.mostly(str(self.number(40)), None, "", "5"),
            self.pick("Ana", " ANA", "Émile", "émile ", 'Bo "B"', "", None),
            self.mostly(f"Family{self.number(6)}", "FAMILY1 ", " ", None),
            self.mostly(
                f"{self.number(8)} Oak St, Unit 1", "1 OAK ST, UNIT 1", "", None
            ),
            self.day_text("1990-06-15", "1980-02-29", "2000-03-05", "2030-01-01"),
            self.day_text(
                "2013-01-15", "2020-12-31", "2021-01-01", "2021-07-01", "2021-08-31"
            ),
            self.pick(
                None,
                self.day_text("2013-01-20", "2021-01-02", "2021-07-31", "2022-02-01"),
            ),
            self.pick("True", "False", " yes", "0", "member", None),
        )
        return dict(zip(RIDERS.columns, values))

    def payment(self) -> dict:
        days = (*self._DAYS, "2013-01-31", "2013-02-01", "2021-10-01", "2022-02-02")
        edge_case_amounts = (
            None,
            "$9",
            "9,75",
            "9.755",
            "-0.005",
            "1e1",
            "99999999999999.99",
        )
        return payment(
            self.mostly(str(self.number(400)), None, "", "007"),
            self.day_text(*days),
            self.mostly(
                self.pick("9.75", " 9.750", "10.5", "-9.75", "0"), *edge_case_amounts
            ),
            self.rider_id(),
        )

    def station(self) -> dict:
        lat, long = self.pick(
            (43.5, -38.4), (43.5, -38.4), (89.99, 10), (0, 179.996), (0, -180)
        )
        values = (
            self.station_id(),
            self.pick("Harbor Gate", "Museum, North Door", "Éclair Café", None),
            self.mostly(f"{lat + self.number(8) / 1000:.4f}", None, "43,5", "430"),
            self.mostly(f"{long + self.number(4) / 1000:.4f}", None, "N/A"),
        )
        return dict(zip(STATIONS.columns, values))

    def trip(self) -> dict:
        start = self.instant()
        seconds = self.mostly(
            self.pick(150, 900, 900, 1800, 3600), 0, 0.25, -30, -90, 200_000
        )
        row = trip(
            self.mostly(f"T{self.number(1500)}", None, "", "T1"),
            self.instant_text(start),
            self.instant_text(start + timedelta(seconds=seconds)),
            self.rider_id(),
            (self.station_id(), self.pick("S1", self.station_id())),
        )
        return row | {
            "rideable_type": self.pick("classic_bike", "docked_bike", "CLASSIC", None)
        }

    def lines(self) -> list[dict]:
        row_factories = zip(
            EXTRACTS, (self.rider, self.payment, self.station, self.trip)
        )
        lines = [("notes.txt", "not,an,extract"), ("Trips.csv", "")]
        for extract, make_row in row_factories:
            for row in self.many(make_row, 120):
                line = csv_line(row, extract)
                malformed = (
                    "",
                    "   ",
                    line + ",",
                    line + ',"x,y"',
                    "short,line",
                    "a;b;c",
                    '"",,,',
                )
                lines.append((extract.file_name, self.mostly(line, *malformed)))
        return [
            {"line_id": line_id, "file_name": file_name, "line_text": text}
            for line_id, (file_name, text) in enumerate(lines)
        ]
