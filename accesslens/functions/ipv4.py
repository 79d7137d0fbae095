"""IPv4 text to its 32-bit address number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted quad of one to three ASCII digits per part.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted IPv4 address, else null.

    Each part must be decimal digits with a value of at most 255; IPv6, empty
    text, spaces and parts above 255 give null.
    """
    parts = F.split(ip, r"\.", 4)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(ip.rlike(_DOTTED_QUAD) & in_range, number)
