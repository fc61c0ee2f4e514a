"""Parse DNS queries and responses in binary captures using Spark expressions over the hex-encoded payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from packetloom.functions.columns import concat_parts, let, null_if_empty
from packetloom.functions.frames import (
    extract_bits,
    ipv4_address,
    hex_uint,
    ipv6_address,
)
from packetloom.operators.frames import UDP
from packetloom.operators.packets import filter_and_select

_PORT, _HEADER, _LONGEST_NAME = 53, 12, 255
# Record types and the NXDOMAIN response code.
_A, _AAAA, _NO_SUCH_NAME = 1, 28, 3
# Size in bytes of the fixed fields after an answer's name: TYPE, CLASS, TTL and RDLENGTH.
_RECORD_FIELDS = 10

# Labels are length-prefixed. A label sequence ends with a zero byte or a compression pointer to the next sequence.
_LABEL = "|".join(f"{size:02X}.{{{2 * size}}}" for size in range(1, 64))
_LABEL_SEQUENCE_PATTERN = rf"^((?:(?=[0-3])(?:{_LABEL})){{0,127}}+)(?:00|[C-F]...)"


def _parse_name(message: Column, start: Column) -> Column:
    """Parse the DNS name at ``start`` into its ``labels`` and the ``end`` offset of the name field.

    Returns null if the name is malformed or a compression pointer does not point backwards.
    """

    def make_state(labels: Column, end: Column, next_offset: Column) -> Column:
        return struct(
            labels.alias("labels"),
            end.cast("int").alias("end"),
            next_offset.cast("int").alias("following"),
        )

    def read_labels(state: Column, remaining: Column) -> Column:
        def append_labels(labels: Column) -> Column:
            labels_end = state["following"] + shiftright(length(labels), 1)
            pointer = when(
                hex_uint(message, labels_end, 1) > 0,
                hex_uint(message, labels_end, 2) - 0xC000,
            )
            end = coalesce(
                state["end"], labels_end + when(pointer.isNull(), 1).otherwise(2)
            )
            return when(
                pointer.isNull() | (pointer < labels_end),
                make_state(concat(state["labels"], labels), end, pointer),
            )

        return when(
            remaining.rlike(_LABEL_SEQUENCE_PATTERN),
            let(regexp_extract(remaining, _LABEL_SEQUENCE_PATTERN, 1), append_labels),
        )

    def advance(state: Column, _: Column) -> Column:
        remaining = substr(message, 2 * state["following"] + 1)
        return when(state["following"].isNull(), state).otherwise(
            read_labels(state, remaining)
        )

    def validate_name(state: Column) -> Column:
        return when(
            state["following"].isNull() & (length(state["labels"]) < 2 * _LONGEST_NAME),
            state,
        )

    iterations = sequence(
        lit(0), least(shiftright(length(message), 2), lit(_LONGEST_NAME // 2))
    )
    return aggregate(
        iterations, make_state(lit(""), lit(None), start), advance, validate_name
    )


def _type_name(record_type: Column) -> Column:
    return (
        when(record_type == _A, "A")
        .when(record_type == _AAAA, "AAAA")
        .otherwise(concat_parts("Type", record_type))
    )


def _parse_answers(message: Column, start: Column) -> Column:
    """Parse the answer records into strings, or return null if any record is malformed or truncated."""

    def make_state(answers: Column, position: Column) -> Column:
        state = struct(
            answers.cast("array<string>").alias("texts"),
            position.cast("int").alias("position"),
        )
        return when(2 * position <= length(message), state)

    def read_record(state: Column, _: Column) -> Column:
        def read_fields(offset: Column) -> Column:
            record_type = hex_uint(message, offset, 2)
            data_length = hex_uint(message, offset + 8, 2)
            data_offset = offset + _RECORD_FIELDS
            address = when(
                (record_type == _A) & (data_length == 4),
                ipv4_address(hex_uint(message, data_offset, 4)),
            ).when(
                (record_type == _AAAA) & (data_length == 16),
                ipv6_address(substring(message, 2 * data_offset + 1, 32)),
            )
            return make_state(
                array_append(
                    state["texts"], concat_ws(" ", _type_name(record_type), address)
                ),
                data_offset + data_length,
            )

        return when(
            state.isNotNull(),
            let(_parse_name(message, state["position"])["end"], read_fields),
        )

    iterations = array_repeat(lit(0), hex_uint(message, 6, 2).cast("int"))
    return aggregate(iterations, make_state(array(), start), read_record)["texts"]


def _summarize_message(message: Column, question: Column, answers: Column) -> Column:
    def decode_label(label: Column) -> Column:
        return regexp_replace(
            decode(unhex(substr(label, lit(3))), "ISO-8859-1"), "[^!-~]", "?"
        )

    name = array_join(
        transform(regexp_extract_all(question["labels"], lit(_LABEL), 0), decode_label),
        ".",
    )
    query_id = hex_uint(message, 0, 2)
    flags = hex_uint(message, 2, 2)
    length_suffix = concat_parts("(", col("length"), ")")
    recursion_marker = when(extract_bits(flags, 8, 1) == 1, "+").otherwise("")
    query_summary = concat_parts(
        query_id,
        recursion_marker,
        " ",
        _type_name(hex_uint(message, question["end"], 2)),
        "? ",
        name,
        ". ",
        length_suffix,
    )
    response_summary = concat_ws(
        " ",
        concat_parts(query_id),
        when(extract_bits(flags, 0, 4) == _NO_SUCH_NAME, "NXDomain"),
        concat_ws(
            "/", *(concat_parts(hex_uint(message, offset, 2)) for offset in (6, 8, 10))
        ),
        null_if_empty(array_join(answers, ", ")),
        length_suffix,
    )
    summary = when(extract_bits(flags, 15, 1) == 1, response_summary).otherwise(
        query_summary
    )
    parsed = struct(
        name.alias("query_name"), answers.alias("answers"), summary.alias("summary")
    )
    return when(answers.isNotNull(), parsed)


def parse_dns_message() -> Column:
    """Parse a decoded packet into a struct of ``query_name``, ``answers`` and ``summary``.

    Returns null unless the packet is UDP on port 53 and its payload contains exactly one question and all the answers.
    """

    def parse_payload(message: Column) -> Column:
        def parse_after_question(question: Column) -> Column:
            return let(
                _parse_answers(message, question["end"] + 4),
                lambda answers: _summarize_message(message, question, answers),
            )

        return when(
            hex_uint(message, 4, 2) == 1,
            let(_parse_name(message, lit(_HEADER)), parse_after_question),
        )

    is_dns = (col("protocol") == UDP) & (
        (col("src_port") == _PORT) | (col("dst_port") == _PORT)
    )
    return when(is_dns, let(F.hex("payload"), parse_payload))


def extract_dns_messages(packets: DataFrame) -> DataFrame:
    """Extract DNS messages from decoded packets, which must have been read with their payload."""
    metadata_cols = ("file_id", "record_no", "ts", "src_ip", "dst_ip")
    parser_cols = ("protocol", "src_port", "dst_port", "length", "payload")
    datagrams = filter_and_select(
        packets, col("protocol") == UDP, *metadata_cols, *parser_cols
    )
    return datagrams.select(
        *metadata_cols, inline(array_compact(array(parse_dns_message())))
    )
