"""Task-local temporal reachability for tracing a compromise through the contacts of one time range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_UNREACHABLE_TIME = np.iinfo(np.int64).max


def carrying_contacts(contacts: pa.Table, frontier: pa.Table) -> pa.Table:
    """Return the contacts that first reach each host, starting from the frontier's ``src`` hosts at time ``reached``.

    Each iteration relaxes, in one vectorised step, all later outgoing contacts of hosts whose arrival time just improved.
    """
    hosts, host_ids = np.unique(
        np.concatenate([contacts["src"], contacts["dst"], frontier["src"]]),
        return_inverse=True,
    )
    src_ids, dst_ids, active_ids = np.split(
        host_ids, [len(contacts), 2 * len(contacts)]
    )
    contact_times = contacts["at"].to_numpy()
    edges_by_src = np.argsort(src_ids)
    out_degrees = np.bincount(src_ids, minlength=len(hosts))
    end_offsets = np.cumsum(out_degrees)
    arrival_times = np.full(len(hosts), _UNREACHABLE_TIME)
    arrival_times[active_ids] = frontier["reached"].to_numpy()
    while len(active_ids):
        edge_counts = out_degrees[active_ids]
        edge_ids = edges_by_src[
            np.repeat(end_offsets[active_ids] - np.cumsum(edge_counts), edge_counts)
            + np.arange(edge_counts.sum())
        ]
        edge_ids = edge_ids[
            (arrival_times[src_ids[edge_ids]] < contact_times[edge_ids])
            & (contact_times[edge_ids] < arrival_times[dst_ids[edge_ids]])
        ]
        np.minimum.at(arrival_times, dst_ids[edge_ids], contact_times[edge_ids])
        active_ids = np.unique(dst_ids[edge_ids])
    return contacts.filter(
        (arrival_times[src_ids] < contact_times)
        & (contact_times == arrival_times[dst_ids])
    )
