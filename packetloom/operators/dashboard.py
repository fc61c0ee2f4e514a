"""Aggregations for the traffic dashboard, computed from typed packets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    when,
)

from packetloom.functions.clock import period_index, period_start
from packetloom.functions.columns import ColumnOrName
from packetloom.plans.ordering import with_row_number
from packetloom.plans.skew import lookup_join, with_group_max
from packetloom.storage.scratch import store

SIDES = ("source", "destination")

_ANY_ENDPOINT = "*"


def packets_by_endpoint(packets: DataFrame, side: str) -> DataFrame:
    """Count packets per ``source`` or ``destination``. Null endpoints form one group with a count of 0."""
    return packets.groupBy(side).agg(count(side).alias("packets"))


def rank_endpoints(counts: DataFrame, side: str, top: int | None = None) -> DataFrame:
    """Add ``rank`` by descending packet count, then endpoint name, optionally keeping only the ``top`` endpoints."""
    order = [desc("packets"), asc(side)]
    return with_row_number(
        counts if top is None else counts.orderBy(*order).limit(top), [], order, "rank"
    )


def packets_by_pair(packets: DataFrame) -> DataFrame:
    """Count packets per source-destination pair, keeping null sources and dropping null destinations."""
    return (
        packets.filter(isnotnull("destination"))
        .groupBy("destination", "source")
        .agg(count("*").alias("packets"))
    )


def rank_sources_per_destination(pairs: DataFrame) -> DataFrame:
    """Add each source's ``rank`` within its destination; a server with millions of clients is ranked in parallel."""
    return with_row_number(
        pairs, ["destination"], [desc("packets"), asc_nulls_last("source")], "rank"
    )


def bytes_by_second_and_flag(packets: DataFrame, *keys: str) -> DataFrame:
    """Sum payload bytes by ``second``, ``flag_group`` and any extra ``keys``; null if all lengths are null."""
    return (
        packets.groupBy(*keys, period_index("ts").alias("second"), "flag_group")
        .agg(F.sum("length").alias("bytes"))
        .withColumn("second", period_start("second"))
    )


def compute_dashboard_metrics(packets: DataFrame) -> DataFrame:
    """Compute metrics for the ``source``, ``destination``, ``pair`` and ``length`` sheets in a single pass."""
    grouping_sets = [
        ["source"],
        ["destination"],
        ["source", "destination"],
        ["second", "flag_group"],
    ]
    by_source, by_destination = (grouping(side) == 0 for side in SIDES)
    sheet_name = (
        when(by_source & by_destination, "pair")
        .when(by_source, "source")
        .when(by_destination, "destination")
        .otherwise("length")
    )
    sheet = col("sheet")
    record_count = when(coalesce(*SIDES).isNotNull(), col("records")).otherwise(0)
    return (
        packets.select(
            *SIDES, period_index("ts").alias("second"), "flag_group", "length"
        )
        .groupingSets(grouping_sets, *SIDES, "second", "flag_group")
        .agg(
            sheet_name.alias("sheet"),
            count("*").alias("records"),
            F.sum("length").alias("bytes"),
        )
        .filter((sheet != "pair") | isnotnull("destination"))
        .select(
            sheet,
            *SIDES,
            period_start("second").alias("second"),
            "flag_group",
            when(sheet == "length", col("bytes"))
            .otherwise(record_count)
            .alias("amount"),
        )
    )


def _endpoint_join_key(endpoint: str) -> Column:
    """Encode an endpoint as a non-null join key that cannot collide with ``_ANY_ENDPOINT``."""
    return coalesce(concat(lit("="), endpoint), lit("null"))


def _selected_endpoints(selections: DataFrame, side: str) -> DataFrame:
    """Return each selection's endpoint keys for ``side``, or ``_ANY_ENDPOINT`` if that side is unfiltered."""
    selected = selections.filter(col("side") == side).select(
        "selection_id", _endpoint_join_key("endpoint").alias(side)
    )
    selection_ids = selections.select("selection_id").distinct()
    return selection_ids.join(selected.distinct(), "selection_id", "left").fillna(
        {side: _ANY_ENDPOINT}
    )


def _routing_key(side: str, endpoint_key: ColumnOrName) -> Column:
    return concat(lit(side), endpoint_key).alias("route")


def selection_bytes_by_second(packets: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute :func:`bytes_by_second_and_flag` for every ``selection_id`` in a single pass over the packets.

    Unselected endpoints are mapped to a wildcard before aggregation. Each subtotal is then joined only to selections
    that include its source, or that have no source filter and either include its destination or have no filter at all.
    """
    wildcard = lit(_ANY_ENDPOINT)
    sources = _selected_endpoints(selections, "source")
    destinations = store(_selected_endpoints(selections, "destination"))
    source_routes = sources.filter(col("source") != wildcard).select(
        "selection_id", _routing_key("source", "source")
    )
    any_source_selections = sources.filter(col("source") == wildcard).join(
        destinations.rows, "selection_id"
    )
    routes = store(
        source_routes.union(
            any_source_selections.select(
                "selection_id", _routing_key("destination", "destination")
            )
        )
    )
    selected_keys = store(
        selections.select(
            _endpoint_join_key("endpoint").alias("pick"), lit(True).alias("is_picked")
        ).distinct()
    )

    for side in SIDES:
        packets = lookup_join(
            packets.withColumn("pick", _endpoint_join_key(side)),
            selected_keys,
            ["pick"],
            "left",
        )
        key_or_wildcard = when(col("is_picked"), col("pick")).otherwise(wildcard)
        packets = packets.withColumn(side, key_or_wildcard).drop("pick", "is_picked")
    routing_keys = array(
        *(_routing_key(side, side) for side in SIDES),
        _routing_key("destination", wildcard),
    )
    subtotals = bytes_by_second_and_flag(packets, *SIDES).withColumn(
        "route", explode(array_distinct(routing_keys))
    )
    subtotals = lookup_join(subtotals, routes, ["route"])
    subtotals = subtotals.withColumn(
        "destination", explode(array_distinct(array("destination", wildcard)))
    )
    subtotals = lookup_join(subtotals, destinations, ["selection_id", "destination"])
    return subtotals.groupBy("selection_id", "second", "flag_group").agg(
        F.sum("bytes").alias("bytes")
    )


def filter_by_selection(
    packets: DataFrame,
    sources: list[str | None] | None = None,
    destinations: list[str | None] | None = None,
) -> DataFrame:
    """Filter packets by one selection. A ``None`` entry matches nulls; an empty or omitted list matches everything."""
    for side, endpoints in zip(SIDES, (sources, destinations)):
        if endpoints:
            is_selected = col(side).isin(
                [endpoint for endpoint in endpoints if endpoint is not None]
            )
            packets = packets.filter(
                is_selected | isnull(side) if None in endpoints else is_selected
            )
    return packets


def with_packet_length(packets: DataFrame) -> DataFrame:
    """Add ``packet_length``, the maximum length across records with the same ``packet_id``."""
    return with_group_max(packets, ["packet_id"], "length", "packet_length")


def packet_totals(packets: DataFrame) -> DataFrame:
    """Return record counts and exact distinct packet counts at the ``sensor``, ``date`` and ``all`` rollup levels."""
    level = (
        when(grouping("sensor") == 0, "sensor")
        .when(grouping("capture_date") == 0, "date")
        .otherwise("all")
    )
    # A rollup of empty input returns no rows. A null placeholder keeps the grand total row without affecting counts.
    placeholder_row = packets.sparkSession.range(1).select(
        lit(None).cast("long").alias("packet_id")
    )
    return (
        packets.select("capture_date", "sensor", "packet_id")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("capture_date", "sensor")
        .agg(
            level.alias("level"),
            count("packet_id").alias("records"),
            count_distinct("packet_id").alias("documents"),
        )
        .filter((col("records") > 0) | (col("level") == "all"))
        .select("level", "capture_date", "sensor", "records", "documents")
    )
