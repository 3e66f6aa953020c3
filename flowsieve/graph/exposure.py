"""Temporal reachability: how far labelled anomalies could have spread along time-ordered flows."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_true_anomaly
from flowsieve.graph.batches import CHUNK_ROWS, rechunk_batches
from flowsieve.graph.components import find_connected_components
from flowsieve.runtime import Saved, checkpoint, spool

_IS_INFECTIOUS = "(source_exposed_at <= flow_time) IS TRUE"


def trace_exposure(flows: DataFrame, piece_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return the earliest time each host could have been reached from an anomalous source.

    A source is exposed from its first flow labelled anomalous, and a flow from an exposed host
    exposes its destination. Flows into already exposed hosts cannot affect the result and are
    pruned, initially using direct exposures only. The rest are range-partitioned by time. Each
    iteration follows the paths within each chunk to their end; if that does not converge, later
    iterations also propagate along first contacts, which can cross any number of chunks at once.
    """
    exposed = spool(
        flows.where(is_true_anomaly())
        .groupBy(F.col("source_ip").alias("host_ip"))
        .agg(F.min("flow_time").alias("exposed_at"), F.lit(True).alias("is_origin"))
    )
    contacts = flows.where("source_ip != destination_ip")
    direct_contacts = _prune_contacts(contacts, exposed).where(_IS_INFECTIOUS)
    exposed = _merge_arrivals(
        exposed, direct_contacts.select("destination_ip", "flow_time")
    )
    for iteration in count():
        pruned = _prune_contacts(contacts, exposed)
        is_range_partitioned = iteration > 0 and exposed.is_small
        contacts = spool(
            pruned if is_range_partitioned else _range_partition_contacts(pruned)
        ).frame
        if contacts.where(_IS_INFECTIOUS).isEmpty():
            return exposed.frame
        arrivals = _follow_chains(contacts, piece_rows)
        if iteration > 0:
            arrivals = arrivals.union(_propagate_first_contacts(contacts))
        exposed = _merge_arrivals(exposed, arrivals)


def _merge_arrivals(exposed: Saved, arrivals: DataFrame) -> Saved:
    """Merge (host, time) rows into the exposures, keeping the earliest time per host."""
    return spool(
        exposed.frame.union(arrivals.withColumn("is_origin", F.lit(False)))
        .groupBy("host_ip")
        .agg(
            F.min("exposed_at").alias("exposed_at"),
            F.max("is_origin").alias("is_origin"),
        )
    )


def _prune_contacts(contacts: DataFrame, exposed: Saved) -> DataFrame:
    """Drop contacts whose destination was already exposed, and add the source's exposure time."""

    def get_exposure_lookup(side: str) -> DataFrame:
        return exposed.lookup.selectExpr(
            f"host_ip AS {side}_ip", f"exposed_at AS {side}_exposed_at"
        )

    return (
        contacts.select("source_ip", "destination_ip", "flow_time")
        .join(get_exposure_lookup("destination"), "destination_ip", "left")
        .where("destination_exposed_at IS NULL OR flow_time < destination_exposed_at")
        .join(get_exposure_lookup("source"), "source_ip", "left")
        .select("source_ip", "destination_ip", "flow_time", "source_exposed_at")
    )


def _range_partition_contacts(contacts: DataFrame) -> DataFrame:
    sort_cols = ["flow_time", "source_ip", "destination_ip"]
    return (
        contacts.distinct()
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _propagate_first_contacts(contacts: DataFrame) -> DataFrame:
    """Find the hosts reachable by paths of any length that use only first inbound contacts.

    A host's parent is the source of its first contact, provided that source's own first contact
    came no later. This forms trees, and a whole tree is reached if its root contact is infectious.
    """
    first_contact_expr = F.min(
        F.expr(f"struct(flow_time, NOT ({_IS_INFECTIOUS}) AS is_dormant, source_ip)")
    )
    first_contacts = checkpoint(
        contacts.groupBy(F.col("destination_ip").alias("node"))
        .agg(first_contact_expr.alias("first"))
        .select("node", "first.*")
    )
    parents = first_contacts.lookup.selectExpr(
        "node AS source_ip", "flow_time AS parent_time"
    )
    edges = (
        first_contacts.frame.join(parents, "source_ip")
        .where("is_dormant AND parent_time <= flow_time")
        .selectExpr(
            "greatest(node, source_ip) AS node", "least(node, source_ip) AS smaller"
        )
    )
    trees = first_contacts.frame.join(
        find_connected_components(checkpoint(edges)).lookup, "node", "left"
    )
    trees = trees.withColumn("tree", F.coalesce("smaller", "node"))
    reached_trees = checkpoint(trees.where("NOT is_dormant").select("tree"))
    return trees.join(reached_trees.lookup, "tree", "left_semi").select(
        "node", "flow_time"
    )


def _follow_chains(contacts: DataFrame, piece_rows: int) -> DataFrame:
    def traverse_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_compute_earliest_arrivals, rechunk_batches(batches, piece_rows))

    flagged_contacts = contacts.selectExpr(
        "source_ip", "destination_ip", "flow_time", _IS_INFECTIOUS
    )
    return flagged_contacts.mapInArrow(
        traverse_chunks, "host_ip double, exposed_at timestamp_ntz"
    )


def _compute_earliest_arrivals(contacts: pa.Table) -> pa.RecordBatch:
    """Compute earliest arrivals in a chunk by breadth-first search from known infectious contacts.

    Contacts are sorted by source and time, so an arrival at a host activates a contiguous range,
    and an earlier arrival only extends it. Each contact therefore enters the frontier at most once.
    """
    sources, destinations, times, is_infectious = (
        column.to_numpy() for column in contacts.columns
    )
    hosts, endpoints = np.unique(
        np.concatenate([sources, destinations]), return_inverse=True
    )
    unique_times, time_ranks = np.unique(times, return_inverse=True)
    sources, destinations = endpoints.reshape(2, -1)
    sort_keys = sources * len(unique_times) + time_ranks
    sort_order = np.argsort(sort_keys)
    sort_keys = sort_keys[sort_order]

    arrivals = np.full(len(hosts), len(unique_times))
    frontier = np.flatnonzero(is_infectious)
    while len(frontier):
        targets = np.unique(destinations[frontier])
        range_ends = np.searchsorted(
            sort_keys, targets * len(unique_times) + arrivals[targets]
        )
        np.minimum.at(arrivals, destinations[frontier], time_ranks[frontier])
        counts = range_ends - np.searchsorted(
            sort_keys, targets * len(unique_times) + arrivals[targets]
        )
        frontier = sort_order[
            np.arange(counts.sum()) + np.repeat(range_ends - counts.cumsum(), counts)
        ]
    is_reached = arrivals < len(unique_times)
    return pa.record_batch(
        {"host_ip": hosts[is_reached], "exposed_at": unique_times[arrivals[is_reached]]}
    )
