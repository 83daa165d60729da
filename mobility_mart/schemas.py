"""Schemas for the four source extracts, used for CSV parsing, column naming and type casting."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Extract:
    """The name and positional schema of a headerless source file. The first column is the key."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def typed_fields(self) -> list[StructField]:
        """The non-string fields, whose values can fail to parse."""
        return [field for field in self.schema if field.dataType != TEXT]

    @property
    def bronze_schema(self) -> StructType:
        """The all-string schema (``_c0``, ``_c1``, ...) used to read and land the raw file."""
        return build_schema(
            **{f"_c{position}": TEXT for position in range(len(self.schema))}
        )


RIDERS = Extract(
    "riders",
    build_schema(
        rider_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        rider_address=TEXT,
        birthday_date=DateType(),
        account_start_date=DateType(),
        account_end_date=DateType(),
        is_member=BooleanType(),
    ),
)
PAYMENTS = Extract(
    "payments",
    build_schema(
        payment_id=TEXT, payment_date=DateType(), payment_amount=MONEY, rider_id=TEXT
    ),
)
STATIONS = Extract(
    "stations",
    build_schema(
        station_id=TEXT,
        station_name=TEXT,
        station_lat=FloatType(),
        station_long=FloatType(),
    ),
)
TRIPS = Extract(
    "trips",
    build_schema(
        trip_id=TEXT,
        rideable_type=TEXT,
        started_at=TimestampType(),
        ended_at=TimestampType(),
        start_station_id=TEXT,
        end_station_id=TEXT,
        rider_id=TEXT,
    ),
)
EXTRACTS = (RIDERS, PAYMENTS, STATIONS, TRIPS)

GOLD_TRIPS = StructType(
    [
        *TRIPS.schema,
        *build_schema(trip_duration_min=DoubleType(), rider_age=IntegerType()),
    ]
)

# CDC metadata columns that precede the full after-image of each row in a change feed.
CHANGE_HEADER = build_schema(
    update_id=LongType(), changed_at=TimestampType(), is_deleted=BooleanType()
)

ROUTE_KEYS = ["start_station_id", "end_station_id"]
RIDER_MONTH_KEYS = ["rider_id", "year", "month"]
