"""Column-level building blocks: every function returns a Spark Column built
from built-in expressions, so it stays inside whole-stage code generation."""

from accesslens.functions.logfields import (
    content_key,
    day_key,
    is_wall_clock,
    log_fields,
    strict_bigint,
)
from accesslens.functions.ipv4 import ipv4_number
from accesslens.functions.timecols import instant_to_wall_clock, wall_clock_instant

__all__ = [
    "content_key",
    "day_key",
    "instant_to_wall_clock",
    "ipv4_number",
    "is_wall_clock",
    "log_fields",
    "strict_bigint",
    "wall_clock_instant",
]
