"""Lines of a web server's own log, rewritten as tab-separated log lines."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# IP - - [dd/Mon/yyyy:HH:mm:ss +ZZZZ] "GET PATH HTTP/1.1" 200 BYTES
_LINE = (
    r'^([^\x00-\x20"]+) - - \[([0-9]{2})/(' + "|".join(MONTHS) + r")/([0-9]{4}):"
    r"((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]) [+-][0-9]{4}\] "
    r'"GET (/[^\x00-\x20"]*) HTTP/1\.1" 200 ([0-9]+|-)\z'
)


def tab_separated(line: Column, site: str) -> Column:
    """``time<TAB>url<TAB>bytes<TAB>ip`` of a successful GET request, or null for any
    other line and for dates that do not exist. The zone is ignored, the url gets
    the host of ``site`` back, and ``-`` (no bytes sent) becomes 0."""
    host = re.sub(r"([\\$])", r"\\\1", site.rstrip("/"))
    text = F.regexp_replace(line, _LINE, f"$4-$3-$2 $5\t{host}$6\t$7\t$1")
    month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(text, 6, 3)).cast("string"), 2, "0")
    date = F.concat(F.substring(text, 1, 5), month, F.substring(text, 9, 3))
    cleaned = F.concat(date, F.replace(F.substring(text, 12, 1 << 30), F.lit("\t-\t"), F.lit("\t0\t")))
    return F.when(line.rlike(_LINE) & F.try_to_date(date, "yyyy-MM-dd").isNotNull(), cleaned)
