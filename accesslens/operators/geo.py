"""IP geography: validate the range table and label requests with a city.

The lookup is a range join (``ip_start <= n <= ip_end``). A bare range
condition plans as a nested-loop join, so each range is exploded over the
fixed-width address blocks it touches and the join becomes an equi-join on the
block number plus the bounds check. The block width is chosen from the table:
the narrowest width whose exploded size stays under the broadcast budget, which
keeps the candidates per probe small. The exploded table is broadcast only when
its row count, measured first, is under that budget. Larger range tables are merged
with the distinct addresses instead: in address order, the last range that starts at or
before an address is the only one that can hold it.

Ranges must not overlap, otherwise one request would match twice and inflate
every report, so the table is validated before use.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import UNKNOWN_CITY
from accesslens.functions import ipv4_number

# Largest exploded range table that is broadcast to every task (rows).
BROADCAST_ROW_LIMIT = 200_000
# Candidate block widths, in address bits, narrowest first.
BLOCK_BITS = (8, 12, 16, 20, 24)
# Block width used to find overlapping ranges.
_CHECK_BITS = 16


class InvalidRangesError(ValueError):
    """The IP range table has null bounds, reversed or overlapping ranges."""


def _ordered_pieces(ranges: DataFrame) -> DataFrame:
    """Well-formed ranges clipped to each block they touch (``lo``..``hi``),
    numbered within the block in order, with ``reach``: the furthest end of
    the pieces before them in that block."""
    well_formed = ranges.where(F.col("ip_start") <= F.col("ip_end")).withColumn(
        "rid", F.monotonically_increasing_id()
    )
    block = F.explode(
        F.sequence(F.shiftright("ip_start", _CHECK_BITS), F.shiftright("ip_end", _CHECK_BITS))
    )
    pieces = well_formed.select("rid", "ip_start", "ip_end", "city", block.alias("block")).select(
        "*",
        F.greatest(F.col("ip_start"), F.shiftleft("block", _CHECK_BITS)).alias("lo"),
        F.least(F.col("ip_end"), F.shiftleft("block", _CHECK_BITS) + ((1 << _CHECK_BITS) - 1)).alias("hi"),
    )
    in_block = Window.partitionBy("block").orderBy("lo", "ip_start", "ip_end", "city", "rid")
    return pieces.select(
        "*",
        F.row_number().over(in_block).alias("pos"),
        F.max("hi").over(in_block.rowsBetween(Window.unboundedPreceding, -1)).alias("reach"),
    )


def validate_ip_ranges(ranges: DataFrame) -> DataFrame:
    """One row per problem of the range table; empty when it is valid.

    ``null_bound`` and ``reversed`` rows describe a single range. ``overlap``
    rows describe a pair of well-formed ranges sharing an address, smaller
    range (by start, end, city) first. Overlaps are found without comparing
    all pairs: ranges are clipped to the blocks they touch, sorted within each
    block, and only a range that starts before the furthest end seen so far in
    its block is matched against the ranges before it.
    """
    null_cols = [F.lit(None).cast("bigint").alias("other_start"), F.lit(None).cast("bigint").alias("other_end")]
    nulls = ranges.where(F.col("ip_start").isNull() | F.col("ip_end").isNull()).select(
        F.lit("null_bound").alias("problem"), "ip_start", "ip_end", "city", *null_cols
    )
    reversed_ = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("reversed").alias("problem"), "ip_start", "ip_end", "city", *null_cols
    )

    ordered = _ordered_pieces(ranges)
    late = ordered.where(F.col("lo") <= F.col("reach")).alias("b")
    earlier = ordered.alias("a")
    pairs = late.join(
        earlier,
        (F.col("a.block") == F.col("b.block"))
        & (F.col("a.pos") < F.col("b.pos"))
        & (F.col("a.hi") >= F.col("b.lo"))
        # report each pair once: in the block where their common part begins
        & (F.col("b.block") == F.shiftright(F.greatest("a.ip_start", "b.ip_start"), _CHECK_BITS)),
    )
    a_first = F.struct("a.ip_start", "a.ip_end", "a.city") <= F.struct("b.ip_start", "b.ip_end", "b.city")
    overlaps = pairs.select(
        F.lit("overlap").alias("problem"),
        F.when(a_first, F.col("a.ip_start")).otherwise(F.col("b.ip_start")).alias("ip_start"),
        F.when(a_first, F.col("a.ip_end")).otherwise(F.col("b.ip_end")).alias("ip_end"),
        F.when(a_first, F.col("a.city")).otherwise(F.col("b.city")).alias("city"),
        F.when(a_first, F.col("b.ip_start")).otherwise(F.col("a.ip_start")).alias("other_start"),
        F.when(a_first, F.col("b.ip_end")).otherwise(F.col("a.ip_end")).alias("other_end"),
    )
    return nulls.unionByName(reversed_).unionByName(overlaps)


def _problem_rows(ranges: DataFrame) -> DataFrame:
    """Problems of the range table without listing overlap pairs: a range
    that starts before the furthest end seen in its block is enough."""
    nulls = ranges.where(F.col("ip_start").isNull() | F.col("ip_end").isNull()).select(
        F.lit("null_bound").alias("problem"), "ip_start", "ip_end", "city"
    )
    reversed_ = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("reversed").alias("problem"), "ip_start", "ip_end", "city"
    )
    return nulls.unionByName(reversed_).unionByName(
        _ordered_pieces(ranges).where(F.col("lo") <= F.col("reach")).select(
            F.lit("overlap").alias("problem"), "ip_start", "ip_end", "city"
        )
    )


def assert_valid_ranges(ranges: DataFrame, show: int = 5) -> None:
    """Raise :class:`InvalidRangesError` when the range table has any problem."""
    _raise_if_problems(_problem_rows(ranges).take(show))


def _raise_if_problems(problems) -> None:
    if problems:
        listed = "; ".join(str(p.asDict()) for p in problems)
        raise InvalidRangesError(f"IP range table is not usable: {listed}")


@dataclass
class RangeIndex:
    """Ranges exploded over address blocks, ready to join on ``_block``."""

    blocks: DataFrame
    bits: int
    rows: int
    broadcast: bool


def build_range_index(
    ranges: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, validate: bool = True, show: int = 5
) -> RangeIndex:
    """Measure the exploded size for each candidate block width and pick the
    narrowest that fits the broadcast budget. With ``validate`` the same
    single job also looks for problems and raises if it finds any. A table
    that exceeds the budget at every width is joined by a shuffle and gets the
    narrowest width that at most doubles it, so that few ranges share a block."""
    well_formed = ranges.where(F.col("ip_start") <= F.col("ip_end"))
    sizes = well_formed.agg(
        *[
            F.coalesce(
                F.sum(F.shiftright("ip_end", b) - F.shiftright("ip_start", b) + 1), F.lit(0)
            ).alias(f"b{b}")
            for b in BLOCK_BITS
        ]
    ).withColumn("problem", F.lit(None).cast("string"))
    if validate:
        rows = sizes.unionByName(_problem_rows(ranges).limit(show), allowMissingColumns=True).collect()
        _raise_if_problems([r for r in rows if r["problem"] is not None])
        measured = next(r for r in rows if r["problem"] is None)
    else:
        measured = sizes.first()
    fitting = [b for b in BLOCK_BITS if measured[f"b{b}"] <= row_limit]
    compact = [b for b in BLOCK_BITS if measured[f"b{b}"] <= 2 * measured[f"b{BLOCK_BITS[-1]}"]]
    bits = (fitting or compact)[0]
    count = measured[f"b{bits}"]
    return _exploded(ranges, bits, count, row_limit)


def _exploded(ranges: DataFrame, bits: int, count: int, row_limit: int) -> RangeIndex:
    well_formed = ranges.where(F.col("ip_start") <= F.col("ip_end"))
    blocks = well_formed.select(
        F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))).alias("_block"),
        F.col("ip_start").alias("_ip_start"),
        F.col("ip_end").alias("_ip_end"),
        F.col("city").alias("_range_city"),
    )
    return RangeIndex(blocks=blocks, bits=bits, rows=count, broadcast=count <= row_limit)


def _merged(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """``_ipn`` with the range that holds it, for each of the distinct ``addresses`` that
    one holds. Ranges must not overlap.

    Addresses and range starts are put in order within blocks of ``1 << _CHECK_BITS``
    addresses, and the last range is carried forward. Each block also receives the last
    range that starts before it. So no range is repeated for the blocks it spans, and no
    block has more than twice as many rows as addresses."""
    starts = ranges.where(F.col("ip_start") <= F.col("ip_end")).select(
        F.shiftright("ip_start", _CHECK_BITS).alias("block"), F.col("ip_start").alias("at"),
        F.struct(F.col("ip_start").alias("_ip_start"), F.col("ip_end").alias("_ip_end"), F.col("city").alias("_range_city")).alias("range"))
    # one row for each of the 65,536 blocks, whatever the tables hold
    blocks = ranges.sparkSession.range(1 << (32 - _CHECK_BITS)).select(F.col("id").alias("block")).join(
        starts.groupBy("block").agg(F.max_by("range", "at").alias("range")), "block", "left")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("block", F.lit(-1).cast("long").alias("at"), F.last("range", ignorenulls=True).over(earlier).alias("range"))
    wanted = addresses.select(F.shiftright("_ipn", _CHECK_BITS).alias("block"), F.col("_ipn").alias("at"), F.col("_ipn"))
    rows = starts.unionByName(carried.where(F.col("range").isNotNull())).unionByName(wanted, allowMissingColumns=True)
    so_far = Window.partitionBy("block").orderBy("at", F.col("_ipn").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select("_ipn", F.last("range", ignorenulls=True).over(so_far).alias("range"))
    return found.where(F.col("_ipn") <= F.col("range._ip_end")).select("_ipn", "range.*")


def locate(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    validate: bool = True,
    index: RangeIndex | None = None,
    extra: tuple = (),
) -> DataFrame:
    """Left-join each row to the range holding its address.

    Adds ``_range_city`` (null when no range holds the address) plus any of
    ``_ip_start``/``_ip_end`` named in ``extra``. One row out per row in.
    """
    index = index or build_range_index(ranges, validate=validate)
    ipn = ipv4_number(F.col(ip_col))
    kept = [c for c in df.columns] + ["_range_city"] + [c for c in ("_ip_start", "_ip_end") if c in extra]
    if not index.broadcast and not df.isStreaming:
        found = _merged(df.select(ipn.alias("_ipn")).where(F.col("_ipn").isNotNull()).distinct(), ranges)
        # rows without an IPv4 address match nothing: spread them instead of shuffling all to one task
        keyed = df.withColumn("_key", F.coalesce(ipn, -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20))))
        return keyed.join(found.withColumnRenamed("_ipn", "_key"), "_key", "left").select(*kept)
    block = F.shiftright(ipn, index.bits)
    if not index.broadcast:
        # rows without an IPv4 address match no block: spread them instead of shuffling all to one task
        block = F.coalesce(block, -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)))
    keyed = df.select("*", ipn.alias("_ipn"), block.alias("_probe_block"))
    side = F.broadcast(index.blocks) if index.broadcast else index.blocks
    joined = keyed.join(
        side,
        (keyed["_probe_block"] == side["_block"])
        & (keyed["_ipn"] >= side["_ip_start"])
        & (keyed["_ipn"] <= side["_ip_end"]),
        "left",
    )
    return joined.select(*kept)


def enrich_ip_city(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    city_col: str = "city",
    unknown: str = UNKNOWN_CITY,
    validate: bool = True,
) -> DataFrame:
    """Set ``city`` to the city of the range holding the row's IPv4 address,
    or ``unknown`` when no range holds it or the text is not an IPv4 address.
    Any existing city column is replaced; columns keep their order."""
    order = df.columns if city_col in df.columns else df.columns + [city_col]
    base = df.select(*[c for c in df.columns if c != city_col])
    located = locate(base, ranges, ip_col, validate)
    city = F.coalesce(F.col("_range_city"), F.lit(unknown)).alias(city_col)
    return located.select(*[city if c == city_col else F.col(c) for c in order])


def ip_range_hits(access: DataFrame, ranges: DataFrame, validate: bool = True) -> DataFrame:
    """Requests, distinct addresses and bytes per range of the table, every
    range listed (zeros for ranges nobody hit).

    Requests are pre-aggregated per address text before the lookup, so the
    join sees each address once per partition rather than once per request.
    """
    per_ip = access.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic"))
    located = locate(per_ip, ranges, "ip", validate, extra=("_ip_start", "_ip_end")).where(
        F.col("_ip_start").isNotNull()
    )
    hits = located.groupBy(F.col("_ip_start").alias("ip_start"), F.col("_ip_end").alias("ip_end")).agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("distinct_ips"),
        F.sum("traffic").alias("traffic"),
    )
    return (
        ranges.join(hits, ["ip_start", "ip_end"], "left")
        .select(
            "ip_start",
            "ip_end",
            "city",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("distinct_ips", F.lit(0)).cast("bigint").alias("distinct_ips"),
            F.coalesce("traffic", F.lit(0)).cast("bigint").alias("traffic"),
        )
    )


# The lookups restated in portable SQL (DuckDB dialect) for cross-checking.
def _sql_parts():
    from accesslens.operators.parse import IP_CITY_SQL, IPV4_NUMBER_SQL, PARSED_LINES_SQL

    return IP_CITY_SQL, IPV4_NUMBER_SQL, PARSED_LINES_SQL


_IP_CITY, _IPV4_NUMBER, _PARSED_LINES = _sql_parts()

ENRICHED_HISTORY_SQL = (
    "SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM ("
    + _IP_CITY.replace("{source}", "(SELECT * EXCLUDE (city) FROM access_history)")
    + ")"
)

RANGE_PROBLEMS_SQL = """
SELECT 'null_bound' AS problem, ip_start, ip_end, city, NULL::BIGINT AS other_start, NULL::BIGINT AS other_end
FROM ip_ranges WHERE ip_start IS NULL OR ip_end IS NULL
UNION ALL
SELECT 'reversed', ip_start, ip_end, city, NULL, NULL FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT 'overlap', a.ip_start, a.ip_end, a.city, b.ip_start, b.ip_end
FROM (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE ip_start <= ip_end) a
JOIN (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE ip_start <= ip_end) b
  ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.ip_start, a.ip_end, a.city, a.rid) < (b.ip_start, b.ip_end, b.city, b.rid)
"""

RANGE_HITS_SQL = f"""
WITH hits AS (
  SELECT r.ip_start, count(*) AS requests, count(DISTINCT p.ip) AS distinct_ips,
         CAST(sum(p.traffic) AS BIGINT) AS traffic
  FROM (SELECT *, {_IPV4_NUMBER} AS _ipn FROM ({_PARSED_LINES})) p
  JOIN ip_ranges r ON p._ipn BETWEEN r.ip_start AND r.ip_end
  GROUP BY r.ip_start
)
SELECT r.ip_start, r.ip_end, r.city, coalesce(h.requests, 0) AS requests,
       coalesce(h.distinct_ips, 0) AS distinct_ips, CAST(coalesce(h.traffic, 0) AS BIGINT) AS traffic
FROM ip_ranges r LEFT JOIN hits h USING (ip_start)
"""
