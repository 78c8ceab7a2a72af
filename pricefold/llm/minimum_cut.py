"""Two-way labelling of a small graph at the least total cost."""

from __future__ import annotations

from collections.abc import Sequence


def least_cost_labels(gains: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimise the cost of going against the gains and of cutting edges.

    ``gains[k]`` is what a yes for node k is worth over a no (negative: a no is
    better); an edge ``(a, b, weight)`` costs its weight if its ends differ.  This
    is a minimum cut between a source joined to the positive nodes and a sink
    joined to the negative ones; the yes side is what the source still reaches
    once the flow is at its maximum.
    """
    left = list(gains)
    room: list[dict[int, float]] = [{} for _ in left]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    near = [list(others) for others in room]
    tiny = 1e-9
    while True:
        # Steps from the nearest node with flow left over, where there is room for flow.
        steps = [0 if gain > tiny else -1 for gain in left]
        order = [k for k, gain in enumerate(left) if gain > tiny]
        starts = order.copy()
        for node in order:
            for other in near[node]:
                if steps[other] < 0 and room[node][other] > tiny:
                    steps[other] = steps[node] + 1
                    order.append(other)
        if not any(left[node] < -tiny for node in order):
            return [step >= 0 for step in steps]
        # Send flow by all ways that lead on at each step; what leads nowhere is tried once.
        tried = [0] * len(left)
        for start in starts:
            way = [start]
            while way:
                node = way[-1]
                if left[node] < -tiny:
                    flow = min(left[start], -left[node], *(room[a][b] for a, b in zip(way, way[1:])))
                    left[start] -= flow
                    left[node] += flow
                    for a, b in zip(way, way[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    way = [start] if left[start] > tiny else []
                elif tried[node] == len(near[node]):
                    way.pop()
                    if way:
                        tried[way[-1]] += 1
                else:
                    other = near[node][tried[node]]
                    if steps[other] == steps[node] + 1 and room[node][other] > tiny:
                        way.append(other)
                    else:
                        tried[node] += 1
