"""Parse the string fields of a packet into typed values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    create_map,
    greatest,
    least,
    lit,
    rpad,
    substring_index,
    translate,
    try_element_at,
    when,
)

from packetloom.functions.columns import ColumnOrName, as_column

# Match octets up to 255 and ports up to 65535, allowing leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]\d\d|\d\d?)"
_PORT = r"(?:[0-5]\d{4}|6[0-4]\d{3}|65[0-4]\d\d|655[0-2]\d|6553[0-5]|\d{1,4})"
_ENDPOINT = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?:\.{_PORT})?\z"

# Maps TCP flags as printed in captures (the dot is ACK) to the groups used in charts.
FLAG_GROUPS = {".": "A", "R.": "R", "S.": "S", "P.": "P", "F.": "F"}

# Address characters in code point order, and the hex digit that encodes each; 0 is reserved for padding.
_ADDRESS_CHARACTERS = ".0123456789"
_ADDRESS_DIGITS = "123456789AB"
_ADDRESS_WIDTH = len("255.255.255.255")


def parse_length(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.rlike(r"^\d{1,9}\z"), text.cast("long"))


def split_endpoint(endpoint: ColumnOrName) -> tuple[Column, Column]:
    """Split ``a.b.c.d`` or ``a.b.c.d.port`` into address and port; both are null unless the whole string is valid."""
    endpoint = as_column(endpoint)
    address = when(endpoint.rlike(_ENDPOINT), substring_index(endpoint, ".", 4))
    return address, when(
        address != endpoint, substring_index(endpoint, ".", -1).cast("int")
    )


def flag_group(flags: ColumnOrName) -> Column:
    """Map ACK combinations to their base flag using ``FLAG_GROUPS``; other values, including null, pass through."""
    group_map = create_map(
        *(lit(text) for pair in FLAG_GROUPS.items() for text in pair)
    )
    return coalesce(try_element_at(group_map, flags), flags)


def subnet(address: ColumnOrName) -> Column:
    return concat(substring_index(address, ".", 3), lit(".0/24"))


def conversation_endpoints() -> list[Column]:
    """Order ``source`` and ``destination`` lexicographically, so both directions of a conversation share a key."""
    return [
        least("source", "destination").alias("endpoint_a"),
        greatest("source", "destination").alias("endpoint_b"),
    ]


def encode_address(address: ColumnOrName) -> Column:
    """Losslessly encode a valid address string as a long that preserves lexicographic order.

    Graph jobs shuffle every address many times; as longs they are smaller and can be hash-aggregated.
    """
    hex_str = rpad(
        translate(address, _ADDRESS_CHARACTERS, _ADDRESS_DIGITS), _ADDRESS_WIDTH, "0"
    )
    return conv(hex_str, 16, 10).cast("long")


def decode_address(encoded: ColumnOrName) -> Column:
    """Decode the output of :func:`encode_address` back into the address string."""
    return translate(F.hex(encoded), _ADDRESS_DIGITS + "0", _ADDRESS_CHARACTERS)
