"""Defaults shared by the jobs. Every one of them can be overridden by argument."""

# Root of the site whose pages are logged; the content key is read after it.
SITE_PREFIX = "http://www.studyhall.example/"

# City label for addresses that no range holds (and for non-IPv4 text).
UNKNOWN_CITY = "unknown"

# The content type that the daily reports count.
VIDEO = "video"

# How many items per city the city report keeps.
TOP_K = 3

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("too_few_fields", "bad_traffic", "bad_cms_id", "bad_time")

# Wall-clock time format of the log's first field.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A report day key: exactly eight ASCII digits, yyyyMMdd.
DAY_PATTERN = r"^[0-9]{8}$"
