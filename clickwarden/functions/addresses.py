"""IPv4 address expressions. Client IPs are not validated upstream, so inputs can be any string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_canonical_ipv4(ip: Column) -> Column:
    """Return whether the entire string is a dotted-decimal IPv4 address without leading zeros."""
    return ip.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def ipv4_to_long(ip: Column) -> Column:
    """Convert a canonical IPv4 address to its 32-bit value; return null for any other string."""
    octets = F.split(ip, r"\.")
    shifted_octets = (
        F.shiftleft(octets[i].cast("long"), shift)
        for i, shift in enumerate(_OCTET_SHIFTS)
    )
    return F.when(is_canonical_ipv4(ip), sum(shifted_octets))


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a 32-bit value to a canonical IPv4 address."""
    octets = (F.shiftright(ip_long, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS)
    return F.concat_ws(".", *(octet.cast("string") for octet in octets))


def ipv4_subnet(ip: Column) -> Column:
    """Return the /24 subnet of a canonical IPv4 address in CIDR notation."""
    return F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))


def normalize_ipv4(ip: Column) -> Column:
    """Normalize to canonical IPv4, stripping proxy hops, quotes, ``::ffff:``, port and padding."""
    first_hop = F.btrim(F.substring_index(ip, ",", 1), F.lit(' "'))
    without_prefix = F.regexp_replace(first_hop, r"\A(?i)::ffff:", "")
    host = F.regexp_replace(without_prefix, r":[0-9]++\z", "")
    unpadded = F.regexp_replace(host, r"(?<![0-9])0{1,2}(?=[0-9])", "")
    is_dotted_quad = host.rlike(r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z")
    return F.when(is_dotted_quad & is_canonical_ipv4(unpadded), unpadded)
