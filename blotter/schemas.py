"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Landing table columns, in the same order as in the CSV exports.
LANDING_SCHEMA = _build_schema(
    id=LongType(),
    case_number=StringType(),
    crime_date=TimestampNTZType(),
    block=StringType(),
    iucr=StringType(),
    primary_type=StringType(),
    description=StringType(),
    location_description=StringType(),
    arrest=BooleanType(),
    domestic=BooleanType(),
    beat=StringType(),
    district=StringType(),
    ward=ShortType(),
    community_area=ShortType(),
    fbi_code=StringType(),
    x_coordinate=IntegerType(),
    y_coordinate=IntegerType(),
    year=ShortType(),
    updated_on=TimestampNTZType(),
    latitude=DecimalType(9, 6),
    longitude=DecimalType(9, 6),
)

LANDING_DESCRIPTION = "One row per record as the source supplied it: typed and unique by id, but not yet cleaned."

# Column descriptions for the landing table and the staging view.
COLUMN_DESCRIPTIONS = {
    "id": "The record's number at the source.",
    "case_number": "The police case, which several records may share.",
    "crime_date": "When it happened, as a wall-clock time. An unknown time is 00:00.",
    "block": "The address, cut to its block.",
    "iucr": "The offence code. Leading zeros and letters matter.",
    "primary_type": "The code's category, as worded at the time.",
    "description": "The code's detail, as worded at the time.",
    "location_description": "The kind of place. OTHER and UNKNOWN are recorded answers.",
    "arrest": "Whether an arrest was made.",
    "domestic": "Whether it was a domestic incident.",
    "beat": "The police beat.",
    "district": "The police district.",
    "ward": "The council ward, on the boundaries of the time.",
    "community_area": "The statistical area; 0 means not assigned.",
    "fbi_code": "The federal classification of the offence code.",
    "x_coordinate": "The position from west to east, in feet; 0, 0 is a failed lookup.",
    "y_coordinate": "The position from south to north, in feet.",
    "year": "The year as supplied, which may contradict crime_date.",
    "updated_on": "When the record last changed at the source.",
    "latitude": "The position in degrees north.",
    "longitude": "The position in degrees east.",
    "update_id": "The feed message that the row came from; null if it was loaded.",
    "crime_id": "The id of the landing record.",
    "date_key": "The day of crime_date as YYYYMMDD.",
}

# Maximum length, in characters, of each string column in the landing table.
MAX_TEXT_LENGTHS = {
    "case_number": 20,
    "block": 50,
    "iucr": 10,
    "primary_type": 60,
    "description": 120,
    "location_description": 80,
    "beat": 10,
    "district": 10,
    "fbi_code": 10,
}

# Exports have one more column than the landing table: a trailing field that duplicates the coordinates.
EXPORT_COLUMN_COUNT = len(LANDING_SCHEMA) + 1

FEED_SCHEMA = StructType(
    [*_build_schema(update_id=LongType(), sent_at=TimestampNTZType()), *LANDING_SCHEMA]
)

# Sort columns for selecting the latest version of a record: source update time, then feed message ID.
# Bulk-loaded rows have a null update_id and lose ties.
VERSION_ORDER = ("updated_on", "update_id")

SOURCE_TABLES = {
    "crimes": LANDING_SCHEMA,
    "crime_updates": FEED_SCHEMA,
    "export_files": _build_schema(
        export_id=LongType(),
        file_name=StringType(),
        load_clean=StringType(),
        header_line=StringType(),
    ),
    "export_lines": _build_schema(
        line_id=LongType(), export_id=LongType(), line_text=StringType()
    ),
    "area_population": _build_schema(
        community_area=ShortType(), census_year=ShortType(), population=IntegerType()
    ),
    "crime_classes": _build_schema(primary_type=StringType(), crime_class=StringType()),
}


def with_update_id_column(schema: StructType) -> StructType:
    """Add ``update_id`` to a landing schema if missing. After a feed merge, it tracks each row's source message."""
    return (
        schema
        if "update_id" in schema.names
        else StructType([*schema, FEED_SCHEMA["update_id"]])
    )
