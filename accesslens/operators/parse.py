"""Turn raw tab-separated log lines into the typed access table.

A line is ``time<TAB>url<TAB>traffic<TAB>ip``; further fields are ignored and
trailing empty fields do not count. A line is accepted when it has four fields,
its traffic is a strict 64-bit integer, its content key reads and its time has
at least ten characters. Every other line is set aside with the first reason it
fails, so accepted plus rejected lines always equal the input.

The whole parse is one projection of built-in expressions over the scan: it
pipelines with the read in a single code-generated stage and never shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import SITE_PREFIX
from accesslens.functions import content_key, day_key, log_fields, strict_bigint
from accesslens.schema import ACCESS_COLUMNS


def _reason(n_fields: Column, traffic: Column, key_ok: Column, time: Column) -> Column:
    return (
        F.when(n_fields < 4, F.lit("too_few_fields"))
        .when(traffic.isNull(), F.lit("bad_traffic"))
        .when(~key_ok, F.lit("bad_cms_id"))
        .when(F.length(time) < 10, F.lit("bad_time"))
    )


def classify_lines(lines: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Every input column plus the parsed fields and ``reason`` (null when the
    line is accepted).

    The tab split is produced by a generator over a one-element array. A
    generator is an optimisation fence: a later filter on ``reason`` is not
    pushed below it, so the split runs once per line instead of once for each
    use inside the pushed-down predicate. Everything stays in one
    code-generated stage with the scan.
    """
    split = lines.select("*", F.explode(F.array(log_fields(F.col("value")))).alias("_fields"))
    fields = F.col("_fields")
    time, url, traffic_text, ip = (F.get(fields, i) for i in range(4))
    cms_type, cms_id, key_ok = content_key(url, prefix)
    traffic = strict_bigint(traffic_text)
    return split.select(
        *[F.col(c) for c in lines.columns],
        time.alias("time"),
        url.alias("url"),
        traffic.alias("traffic"),
        ip.alias("ip"),
        cms_type.alias("cms_type"),
        cms_id.alias("cms_id"),
        day_key(time).alias("day"),
        _reason(F.size(fields), traffic, key_ok, time).alias("reason"),
    )


def day_prefilter(lines: DataFrame, day: str) -> DataFrame:
    """Cheap necessary condition for a line's day key to equal ``day``.

    A parsed day is the first ten characters of the time field without hyphens,
    and the time field opens the line, so the same reading of the raw text must
    already equal ``day``. Applying it before parsing skips the split, casts
    and city lookup for every other day's lines.
    """
    head = F.replace(F.substring(F.col("value"), 1, 10), F.lit("-"), F.lit(""))
    return lines.where(head == F.lit(day))


def accepted_lines(
    lines: DataFrame, prefix: str = SITE_PREFIX, keep: tuple = (), day: str | None = None
) -> DataFrame:
    """Accepted lines with the access columns except ``city``, plus ``keep``;
    with ``day`` only those of that day key."""
    if day is not None:
        lines = day_prefilter(lines, day)
    parsed = classify_lines(lines, prefix).where(F.col("reason").isNull())
    if day is not None:
        parsed = parsed.where(F.col("day") == F.lit(day))
    return parsed.select(*[c for c in ACCESS_COLUMNS if c != "city"], *keep)


def parse_access_log(
    lines: DataFrame,
    ranges: DataFrame,
    prefix: str = SITE_PREFIX,
    keep: tuple = (),
    day: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """The access table: one row per accepted line, with each request's city.

    ``keep`` names input columns to carry along (for example ``arrived``).
    ``day`` restricts the output to one day key and prunes other days' lines
    before they are parsed. Overlapping IP ranges raise an error.
    """
    from accesslens.operators.geo import enrich_ip_city

    located = enrich_ip_city(accepted_lines(lines, prefix, keep, day), ranges, validate=validate)
    return located.select(*ACCESS_COLUMNS, *keep)


def reject_malformed_lines(lines: DataFrame, prefix: str = SITE_PREFIX, keep: tuple = ()) -> DataFrame:
    """``(value, reason)`` for every line that does not parse; the reason is the
    first of too_few_fields, bad_traffic, bad_cms_id, bad_time that applies."""
    classified = classify_lines(lines, prefix).where(F.col("reason").isNotNull())
    return classified.select("value", "reason", *keep)


def split_log_fields(lines: DataFrame) -> DataFrame:
    """Positional fields of every line: time, url, traffic text and ip, null
    where the field does not exist, with the count of fields."""
    split = lines.select("file_name", "line_no", log_fields(F.col("value"), None).alias("_f"))
    return split.select(
        "file_name",
        "line_no",
        F.size("_f").alias("n_fields"),
        F.get("_f", 0).alias("time"),
        F.get("_f", 1).alias("url"),
        F.get("_f", 2).alias("traffic_text"),
        F.get("_f", 3).alias("ip"),
    )


def cast_log_numbers(lines: DataFrame) -> DataFrame:
    """The traffic field of every line that has one, read as a strict 64-bit
    integer (null when the text is not one)."""
    split = lines.select("file_name", "line_no", F.get(log_fields(F.col("value"), 4), 2).alias("traffic_text"))
    return split.where(F.col("traffic_text").isNotNull()).select(
        "file_name", "line_no", "traffic_text", strict_bigint(F.col("traffic_text")).alias("traffic")
    )


def extract_content_key(lines: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Content type and id of every line that has a URL field."""
    split = lines.select("file_name", "line_no", F.get(log_fields(F.col("value"), 3), 1).alias("url"))
    cms_type, cms_id, key_ok = content_key(F.col("url"), prefix)
    return split.where(F.col("url").isNotNull()).select(
        "file_name",
        "line_no",
        "url",
        cms_type.alias("cms_type"),
        cms_id.alias("cms_id"),
        key_ok.alias("key_ok"),
    )


def derive_day_key(lines: DataFrame) -> DataFrame:
    """The ``yyyyMMdd`` day key of every line that has a time field."""
    split = lines.select("file_name", "line_no", F.get(log_fields(F.col("value"), 2), 0).alias("time"))
    return split.where(F.col("time").isNotNull()).select(
        "file_name", "line_no", "time", day_key(F.col("time")).alias("day")
    )


# The parsing rules restated in portable SQL (DuckDB dialect) over the raw
# ``access_lines`` and ``ip_ranges`` tables; tests compare the Spark operators
# with these statements. LINE_FIELDS_SQL yields every line with its fields,
# typed values, day and reject reason.
LINE_FIELDS_SQL = r"""
WITH trimmed AS (
  SELECT *, rtrim(coalesce(value, ''), chr(9)) AS _t FROM access_lines
), split AS (
  SELECT *, CASE WHEN _t = '' THEN []::VARCHAR[] ELSE string_split(_t, chr(9)) END AS _f FROM trimmed
), fields AS (
  SELECT file_name, line_no, arrived, value, CAST(len(_f) AS INTEGER) AS n_fields,
         _f[1] AS time, _f[2] AS url, _f[3] AS traffic_text, _f[4] AS ip
  FROM split
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(traffic_text, '[+-]?[0-9]+')
              THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
         strpos(url, 'http://www.studyhall.example/') AS _p
  FROM fields
), segs AS (
  SELECT *, CASE WHEN _p > 0 THEN string_split(rtrim(substr(url, _p + 29), '/'), '/') END AS _s
  FROM typed
), keyed AS (
  SELECT *, coalesce(_p > 0 AND len(_s) >= 2, false) AS _keyed,
         CASE WHEN regexp_full_match(_s[2], '[+-]?[0-9]+') THEN TRY_CAST(_s[2] AS BIGINT) END AS _id
  FROM segs
)
SELECT file_name, line_no, arrived, value, n_fields, time, url, traffic_text, ip, traffic,
       CASE WHEN NOT _keyed THEN '' WHEN _id IS NOT NULL THEN _s[1] END AS cms_type,
       CASE WHEN NOT _keyed THEN 0 ELSE _id END AS cms_id,
       (NOT _keyed OR _id IS NOT NULL) AS key_ok,
       CASE WHEN length(time) >= 10 THEN replace(substr(time, 1, 10), '-', '') END AS day,
       CASE WHEN n_fields < 4 THEN 'too_few_fields'
            WHEN traffic IS NULL THEN 'bad_traffic'
            WHEN NOT (NOT _keyed OR _id IS NOT NULL) THEN 'bad_cms_id'
            WHEN length(time) < 10 THEN 'bad_time' END AS reason
FROM keyed
"""

# IPv4 text to its address number (null for anything but a dotted quad).
IPV4_NUMBER_SQL = r"""
CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255
     THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
        + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
        + CAST(string_split(ip, '.')[3] AS BIGINT) * 256
        + CAST(string_split(ip, '.')[4] AS BIGINT) END
"""

# Rows of ``{source}`` with the city of the range holding their address.
IP_CITY_SQL = f"""
SELECT l.* EXCLUDE (_ipn), coalesce(r.city, 'unknown') AS city
FROM (SELECT *, {IPV4_NUMBER_SQL} AS _ipn FROM {{source}}) l
LEFT JOIN ip_ranges r ON l._ipn BETWEEN r.ip_start AND r.ip_end
"""

# Accepted lines with their city: the access table plus the line's origin.
PARSED_LINES_SQL = IP_CITY_SQL.replace("{source}", f"({LINE_FIELDS_SQL}) WHERE reason IS NULL")

ACCESS_TABLE_SQL = f"""
SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM ({PARSED_LINES_SQL})
"""

REJECTED_LINES_SQL = f"SELECT value, reason FROM ({LINE_FIELDS_SQL}) WHERE reason IS NOT NULL"

SPLIT_FIELDS_SQL = f"""
SELECT file_name, line_no, n_fields, time, url, traffic_text, ip FROM ({LINE_FIELDS_SQL})
"""

TRAFFIC_NUMBERS_SQL = f"""
SELECT file_name, line_no, traffic_text, traffic FROM ({LINE_FIELDS_SQL}) WHERE traffic_text IS NOT NULL
"""

CONTENT_KEYS_SQL = f"""
SELECT file_name, line_no, url, cms_type, cms_id, key_ok FROM ({LINE_FIELDS_SQL}) WHERE url IS NOT NULL
"""

DAY_KEYS_SQL = f"SELECT file_name, line_no, time, day FROM ({LINE_FIELDS_SQL}) WHERE time IS NOT NULL"
