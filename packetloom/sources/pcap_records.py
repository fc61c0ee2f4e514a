"""Find record boundaries in pcap files, the only decoding step that Spark expressions cannot handle.

Each record header determines the offset of the next record, so tasks scan the headers sequentially.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, groupby, pairwise, product

import numpy as np
import pyarrow as pa

from packetloom.plans.runs import Batches, consecutive_groups, concat_binary

FILE_HEADER = 24
RECORD_HEADER = 16
# Large files are read as text, using this byte as the line separator.
SEPARATOR = b"\n"

_MAX_PLAUSIBLE_FRAME_BYTES = 262_144
_MIN_CONSECUTIVE_HEADERS = 8
_BIG_ENDIAN_MAGIC_BYTE = 0xA1
# Tasks process records in chunks of this many bytes, by start offset. Memory use is a multiple of the records' size.
_CHUNK_BYTES = 1024 * 1024

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("seconds", "fraction", "captured_length", "wire_length"), pa.int64())
    | {"frame": pa.binary(), "record_no": pa.int64()}
)
TRACE_SCHEMA = pa.schema(
    {"file": pa.string(), "big_endian": pa.bool_()}
    | dict.fromkeys(("start", "size", "entry", "records"), pa.int64())
    | dict.fromkeys(("opening", "head", "tail"), pa.binary())
)
CHAIN_SCHEMA = pa.schema(
    [
        *TRACE_SCHEMA,
        ("is_wrong", pa.bool_()),
        ("seam", pa.binary()),
        ("records_before", pa.int64()),
        ("exit", pa.int64()),
    ]
)


def _byte_order(big_endian: bool) -> str:
    return ">" if big_endian else "<"


def _scan_record_offsets(
    data: pa.Buffer, big_endian: bool, offset: int, end: int
) -> Iterator[list[int]]:
    """For each chunk, yield the start offsets of records complete by ``end``, plus the last record's end offset."""
    unpack_captured_length = struct.Struct(_byte_order(big_endian) + "8xI").unpack_from
    while offset + RECORD_HEADER <= end:
        boundaries = [offset]
        chunk_end = min(
            end - RECORD_HEADER + 1, (offset // _CHUNK_BYTES + 1) * _CHUNK_BYTES
        )
        while offset < chunk_end:
            offset += RECORD_HEADER + unpack_captured_length(data, offset)[0]
            if offset > end:
                break
            boundaries.append(offset)
        if len(boundaries) > 1:
            yield boundaries


def split_records(pieces: Batches, frame_bytes: int | None) -> Batches:
    """Explode each input row into one row per pcap record, or a single row of nulls if it has no records.

    Records start at byte offset ``skip`` in ``content``, and the ``origin`` struct is passed through. Output is
    yielded one chunk at a time, so memory overhead stays low regardless of the record count.
    """
    for batch in pieces:
        content, big_endian = batch["content"], batch["big_endian"].to_numpy(
            zero_copy_only=False
        )
        _, offsets_buffer, data = content.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(content) + 1, 4 * content.offset
        )
        boundary_lists = chain.from_iterable(
            _scan_record_offsets(data, order, start + skip, end)
            for order, skip, (start, end) in zip(
                big_endian, batch["skip"].to_pylist(), pairwise(offsets.tolist())
            )
        )
        counts = np.zeros(len(batch), np.int64)
        for _, chunk in groupby(
            boundary_lists, lambda boundaries: boundaries[0] // _CHUNK_BYTES
        ):
            starts = np.fromiter(
                chain.from_iterable(boundaries[:-1] for boundaries in chunk), np.int64
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            chunk_counts = np.bincount(row_indices, minlength=len(batch))
            record_no_base = (
                batch["records_before"].to_numpy()
                + counts
                + 1
                - (np.cumsum(chunk_counts) - chunk_counts)
            )
            counts += chunk_counts

            columns = _record_columns(
                data, starts, big_endian[row_indices], frame_bytes
            )
            columns["record_no"] = pa.array(
                record_no_base[row_indices] + np.arange(len(row_indices))
            )
            yield pa.record_batch(
                {"origin": batch["origin"].take(row_indices), **columns}
            )

        empty_origins = batch["origin"].filter(counts == 0)
        nulls = {
            field.name: pa.nulls(len(empty_origins), field.type)
            for field in RECORD_SCHEMA
        }
        yield pa.record_batch({"origin": empty_origins, **nulls})


def _record_columns(
    data: pa.Buffer, starts: np.ndarray, big_endian: np.ndarray, frame_bytes: int | None
) -> dict[str, pa.Array]:
    headers = np.frombuffer(data, np.uint8)[starts[:, None] + np.arange(RECORD_HEADER)]
    words = (
        np.where(big_endian[:, None], headers.view(">u4"), headers.view("<u4"))
        .astype(np.int64)
        .T
    )
    fields = dict(zip(("seconds", "fraction", "captured_length", "wire_length"), words))
    frame_starts = starts + RECORD_HEADER
    frame_ends = frame_starts + fields["captured_length"].clip(0, frame_bytes)
    # View the buffer as alternating frames and gaps, then select only the frames.
    offsets = np.column_stack([frame_starts, frame_ends]).ravel().astype(np.int32)
    slices = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
    frames = slices.take(np.arange(0, len(slices), 2))
    return {
        **{name: pa.array(values) for name, values in fields.items()},
        "frame": frames,
    }


def join_pieces(pieces: Batches) -> Batches:
    """Reassemble each split's ``content``. The last split gets an extra separator unless its file ends with one."""
    for split, batches in consecutive_groups(pieces, ["file", "start"]):
        content = SEPARATOR.join(
            [*(concat_binary(batch["piece"], SEPARATOR) for batch in batches), b""]
        )
        yield pa.RecordBatch.from_pylist([{**split, "content": content}])


def _guess_boundary(data: pa.Buffer) -> tuple[int | None, bool | None]:
    """Return the first offset and byte order that yield several consecutive plausible record headers."""

    def is_plausible_boundary(offset: int, big_endian: bool) -> bool:
        for _ in range(_MIN_CONSECUTIVE_HEADERS):
            if offset + RECORD_HEADER > data.size:
                break
            fraction, captured_length, wire_length = struct.unpack_from(
                _byte_order(big_endian) + "4xIII", data, offset
            )
            if (
                fraction >= 10**9
                or not 0 < captured_length <= wire_length <= _MAX_PLAUSIBLE_FRAME_BYTES
            ):
                return False
            offset += RECORD_HEADER + captured_length
        return True

    candidates = product(
        range(min(data.size, _MAX_PLAUSIBLE_FRAME_BYTES + RECORD_HEADER)), (False, True)
    )
    return next(
        (candidate for candidate in candidates if is_plausible_boundary(*candidate)),
        (None, None),
    )


def trace_splits(splits: Batches) -> Batches:
    """Count each split's complete ``records`` and return the bytes before (``head``) and after (``tail``) them.

    Scanning starts at the row's ``entry`` offset and uses its byte order. If these are null they are inferred, and
    they remain null if no plausible record boundary is found.
    """
    for batch in splits:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            data = content.as_buffer()
            if row["start"] == 0:
                row.update(
                    entry=min(FILE_HEADER, data.size),
                    big_endian=data[0] == _BIG_ENDIAN_MAGIC_BYTE,
                )
            elif row["entry"] is None:
                row["entry"], row["big_endian"] = _guess_boundary(data)
            if row["entry"] is not None:
                record_count, end = 0, row["entry"]
                for boundaries in _scan_record_offsets(
                    data, row["big_endian"], row["entry"], data.size
                ):
                    record_count = record_count + len(boundaries) - 1
                    end = boundaries[-1]
                row.update(
                    records=record_count,
                    head=data[: row["entry"]].to_pybytes(),
                    tail=data[end:].to_pybytes(),
                )
            row.update(size=data.size, opening=data[:FILE_HEADER].to_pybytes())
            yield pa.RecordBatch.from_pylist([row], TRACE_SCHEMA)


def chain_splits(traces: pa.Table) -> pa.Table:
    """Validate that each split's ``entry`` offset matches the end of the previous split's partial record.

    A file's first split is known to be correct, so all splits are valid if every boundary matches. A mismatched split
    is flagged ``is_wrong`` and gets the entry offset to retry with. Valid splits get ``seam`` (the record spanning
    their start), ``records_before`` and an ``exit`` offset. Splits after a truncated record are left unchanged.
    """
    splits = traces.sort_by("start").to_pylist()
    file_size = traces["file_size"][0].as_py()
    big_endian = splits[0]["big_endian"]
    partial_record = b""
    bytes_needed = FILE_HEADER
    offset = 0
    record_count = 0
    for index, split in enumerate(splits):
        bytes_needed = split["entry"] if bytes_needed is None else bytes_needed
        entry = None if bytes_needed is None else min(bytes_needed, split["size"])
        offset = offset + split["size"]
        if entry is None or (entry, big_endian) != (
            split["entry"],
            split["big_endian"],
        ):
            split.update(is_wrong=entry is not None, entry=entry, big_endian=big_endian)
            # Assume the next split's inferred offset is correct for now, so a single pass finds every mismatch.
            bytes_needed = None
            continue
        if bytes_needed > split["size"]:
            partial_record = partial_record + split["head"]
            bytes_needed = bytes_needed - split["size"]
            continue
        record_count += bool(partial_record)
        split.update(
            seam=partial_record and partial_record + split["head"],
            records_before=record_count,
        )
        split["exit"] = split["size"] - max(len(split["tail"]), offset - file_size)
        partial_record = split["tail"]
        bytes_needed = 0
        record_count = record_count + split["records"]
        if partial_record:
            header = partial_record + b"".join(
                later["opening"] for later in splits[index + 1 : index + RECORD_HEADER]
            )
            captured_length = int.from_bytes(
                header[8:12], "big" if big_endian else "little"
            )
            bytes_needed = RECORD_HEADER + captured_length - len(partial_record)
            if offset + bytes_needed > file_size:
                break
    return pa.Table.from_pylist(splits, CHAIN_SCHEMA)
