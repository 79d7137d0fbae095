"""Schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Raw log lines as delivered by the collector: one row per delivered line.
LOG_LINES = _fields(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("arrived", TimestampNTZType()),
    ("value", StringType()),
)

# IPv4 ranges to city; bounds are inclusive 32-bit address numbers.
IP_RANGES = _fields(
    ("ip_start", LongType()),
    ("ip_end", LongType()),
    ("city", StringType()),
)

# The parsed access table, one row per accepted request.
ACCESS = _fields(
    ("url", StringType()),
    ("cms_type", StringType()),
    ("cms_id", LongType()),
    ("traffic", LongType()),
    ("ip", StringType()),
    ("city", StringType()),
    ("time", StringType()),
    ("day", StringType()),
)
ACCESS_COLUMNS = [f.name for f in ACCESS.fields]

# Requests of signed-in learners, each known by one address.
LEARNER_REQUESTS = StructType([f for f in ACCESS.fields if f.name not in ("url", "city")])

# Lines that failed to parse, with the first rule they broke.
REJECTS = _fields(("value", StringType()), ("reason", StringType()))

# What is stored of text logs that are loaded by file: requests and rejected lines with
# their file, and the files as they were when loaded.
_FILE = StructField("file_name", StringType(), True)
FILE_ACCESS = StructType([*ACCESS.fields, _FILE])
FILE_REJECTS = StructType([*REJECTS.fields, _FILE, StructField("file_group", StringType(), True)])
LOG_FILES = _fields(
    ("file_name", StringType()),
    ("length", LongType()),
    ("modified", TimestampType()),
    ("days", ArrayType(StringType())),
    ("file_group", StringType()),
)

# What is stored of lines that are loaded by arrival, beside the access table.
LOAD_REJECTS = StructType([*REJECTS.fields, StructField("load", StringType(), True)])
LOAD_TOTALS = _fields(
    ("city", StringType()),
    ("cms_id", LongType()),
    ("times", LongType()),
    ("traffics", LongType()),
    ("load", StringType()),
    ("day", StringType()),
)

# The three daily report tables.
VIDEO_VIEWS = _fields(("day", StringType()), ("cms_id", LongType()), ("times", LongType()))
VIDEO_TRAFFIC = _fields(("day", StringType()), ("cms_id", LongType()), ("traffics", LongType()))
CITY_TOP = _fields(
    ("day", StringType()),
    ("cms_id", LongType()),
    ("city", StringType()),
    ("times", LongType()),
    ("times_rank", IntegerType()),
)

# The three reports stacked into one table, tagged by report name.
REPORT_ROWS = _fields(
    ("report", StringType()),
    ("day", StringType()),
    ("cms_id", LongType()),
    ("city", StringType()),
    ("times", LongType()),
    ("traffics", LongType()),
    ("times_rank", IntegerType()),
)
REPORT_COLUMNS = [f.name for f in REPORT_ROWS.fields]

# Per-line field split, exposed for inspection of raw lines.
LOG_FIELDS = _fields(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("n_fields", IntegerType()),
    ("time", StringType()),
    ("url", StringType()),
    ("traffic_text", StringType()),
    ("ip", StringType()),
)

CONTENT_KEY = _fields(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("url", StringType()),
    ("cms_type", StringType()),
    ("cms_id", LongType()),
    ("key_ok", BooleanType()),
)
