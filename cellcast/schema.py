"""Column names and types of the observation schema."""

TRAIN = "train"
TEST = "test"

# Row IDs are unique only within a split.
ROW_KEY = ("split", "row_id")

OBSERVATION_TYPES = {
    "row_id": "bigint",
    "geohash": "string",
    "day_no": "int",
    "clock": "string",
    "demand": "double",
    "road_type": "string",
    "lanes": "int",
    "large_vehicles": "string",
    "landmarks": "string",
    "temperature": "string",
    "weather": "string",
}

# Maps raw CSV header names to observation column names.
CSV_HEADERS = {
    "Index": "row_id",
    "geohash": "geohash",
    "day": "day_no",
    "timestamp": "clock",
    "demand": "demand",
    "RoadType": "road_type",
    "lanes": "lanes",
    "LargeVehicles": "large_vehicles",
    "Landmarks": "landmarks",
    "Temperature": "temperature",
    "Weather": "weather",
}

# `lanes` is optional in all files; test files may also omit `demand`.
REQUIRED_HEADERS = tuple(header for header in CSV_HEADERS if header != "lanes")

# Header of a prediction file.
SUBMISSION_HEADER = ("Index", "demand")

CATEGORY_COLUMNS = ("road_type", "weather")
FLAG_COLUMNS = ("large_vehicles", "landmarks")

# Source file and line of each row. Used to order predictions, never as features.
SOURCE_COLUMNS = ("file_name", "line_no")


def to_ddl(types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
