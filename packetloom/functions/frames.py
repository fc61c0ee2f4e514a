"""Extract fields from the binary ``frame`` column. Offsets are zero-based and integers are big-endian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    concat_ws,
    conv,
    get,
    isnotnull,
    length,
    lit,
    overlay,
    position,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    split,
    substring,
    translate,
    when,
)

from packetloom.functions.columns import ColumnOrName, concat_parts, let

# One letter per TCP flag, least significant bit first; the dot is ACK.
TCP_FLAG_LETTERS = "FSRP.UEW"


def frame_bytes(offset: Column | int, size: Column | int) -> Column:
    return substring("frame", offset + 1, size)


def frame_uint(offset: Column | int, size: int) -> Column:
    """Read an unsigned integer of up to seven bytes from the frame."""
    return conv(F.hex(frame_bytes(offset, size)), 16, 10).cast("long")


def hex_uint(hex_str: Column, offset: Column | int, size: int) -> Column:
    """Read an unsigned integer of up to seven bytes from a hex string."""
    return conv(substring(hex_str, 2 * offset + 1, 2 * size), 16, 10).cast("long")


def extract_bits(value: ColumnOrName, bit_offset: int, num_bits: int) -> Column:
    return shiftright(value, bit_offset).bitwiseAND((1 << num_bits) - 1).cast("int")


def ipv4_address(value: ColumnOrName) -> Column:
    octets = (
        extract_bits(value, bit_offset, 8).cast("string")
        for bit_offset in (24, 16, 8, 0)
    )
    return when(isnotnull(value), concat_ws(".", *octets))


def ipv6_address(hex_str: Column) -> Column:
    """Format 32 hex digits as an RFC 5952 address, compressing the longest run of zero groups (the first on a tie)."""

    def compress_zeros(groups: Column) -> Column:
        zeros = concat_parts(
            array_max(regexp_extract_all(groups, lit("(?::0){2,}(?=:)"), 0)), ":"
        )
        return coalesce(
            overlay(groups, lit("::"), position(zeros, groups), length(zeros)), groups
        )

    groups = regexp_replace(translate(hex_str, "ABCDEF", "abcdef"), "(.{4})", ":$1")
    delimited_groups = concat_parts(regexp_replace(groups, ":0{1,3}", ":"), ":")
    return regexp_replace(
        let(delimited_groups, compress_zeros), r"^:(?!:)|(?<!:):\z", ""
    )


def tcp_flags(flag_byte: Column) -> Column:
    """Format the set TCP flags as letters, or ``none`` if no flag is set."""
    flag_strings = (
        "".join(
            letter for bit, letter in enumerate(TCP_FLAG_LETTERS) if value >> bit & 1
        )
        or "none"
        for value in range(256)
    )
    return get(split(lit(",".join(flag_strings)), ","), flag_byte)
