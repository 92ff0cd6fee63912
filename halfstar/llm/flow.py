"""Minimum-cost flow solver for the transportation problem between old and new shards."""

import numpy as np


def _find_shortest_paths(
    supply: np.ndarray, costs: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph from all sources with remaining supply.

    Returns each sink's distance, each sink's predecessor source, and each source's predecessor sink
    (-1 if none).
    """
    source_dist = np.where(supply > 0, 0.0, np.inf)
    sink_dist = np.full(costs.shape[1], np.inf)
    prev_source = np.full(len(sink_dist), -1)
    prev_sink = np.full(len(source_dist), -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < sink_dist
        if not improved.any():
            return sink_dist, prev_source, prev_sink
        prev_source[improved] = forward_dist.argmin(axis=0)[improved]
        sink_dist = forward_dist.min(axis=0)
        backward_dist = np.where(flow > 0, sink_dist - costs, np.inf)
        improved = backward_dist.min(axis=1) < source_dist
        prev_sink[improved] = backward_dist.argmin(axis=1)[improved]
        source_dist = np.minimum(source_dist, backward_dist.min(axis=1))


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the flow from each source (row) to each sink (column), by successive shortest paths.

    All supply is assigned within the sinks' capacities, minimizing the sum of flow times cost. All
    inputs must be non-negative integers.
    """
    supply = np.array(supply, dtype=np.int64)
    capacity = np.array(capacity, dtype=np.int64)
    if supply.sum() > capacity.sum():
        raise ValueError(
            f"{supply.sum()} bytes do not fit capacities of {capacity.sum()}"
        )
    flow = np.zeros(costs.shape, dtype=np.int64)
    while supply.any():
        distance, prev_source, prev_sink = _find_shortest_paths(supply, costs, flow)
        target = np.where(capacity > 0, distance, np.inf).argmin()
        path_sinks = [target]
        while (predecessor := prev_sink[prev_source[path_sinks[-1]]]) >= 0:
            path_sinks.append(predecessor)
        path_sources = prev_source[path_sinks]
        bottleneck = min(
            capacity[target],
            supply[path_sources[-1]],
            *flow[path_sources[:-1], path_sinks[1:]],
        )
        flow[path_sources, path_sinks] += bottleneck
        flow[path_sources[:-1], path_sinks[1:]] -= bottleneck
        capacity[target] -= bottleneck
        supply[path_sources[-1]] -= bottleneck
        # Direct edges with the same cost are also shortest paths, so augment without a new search.
        for source in np.flatnonzero(supply):
            cumulative_capacity = np.cumsum(
                capacity * (costs[source] == distance[target])
            )
            direct_flow = np.diff(
                np.minimum(cumulative_capacity, supply[source]), prepend=0
            )
            flow[source] += direct_flow
            capacity -= direct_flow
            supply[source] -= direct_flow.sum()
    return flow
