"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
from collections import defaultdict

import numpy as np


def burst_alerts(events, window, threshold, cooldown):
    """Return (id, count) for each alert raised by the given (time, id, district) events."""
    times_by_district = defaultdict(list)
    cooldown_until = {}
    alerts = []
    for time, event_id, district in sorted(events):
        times_by_district[district].append(time)
        count = sum(
            event_time > time - window for event_time in times_by_district[district]
        )
        if count >= threshold and time >= cooldown_until.get(district, time):
            cooldown_until[district] = time + cooldown
            alerts.append((event_id, count))
    return alerts


def components(edges):
    """Return the connected components of a graph as a set of frozensets."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def haversine_meters(point1, point2):
    """Return the haversine distance between two (latitude, longitude) pairs."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def find_nearest_centres(points, centres):
    """Return the index of each point's nearest centre and the squared distance to it."""
    sq_distances = ((points[:, None, :] - np.asarray(centres)[None, :, :]) ** 2).sum(
        axis=2
    )
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def run_lloyd_kmeans(points, centres, max_iterations=20, tolerance=1e-4):
    """Return the final centres, the last iteration's cluster sizes and the iteration count."""
    centres = np.array(centres, dtype=float)
    for iteration in range(1, max_iterations + 1):
        assignments = find_nearest_centres(points, centres)[0]
        previous_centres = centres.copy()
        for cluster_id in np.unique(assignments):
            centres[cluster_id] = points[assignments == cluster_id].mean(axis=0)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= tolerance:
            break
    return centres, np.bincount(assignments, minlength=len(centres)), iteration


def best_kmeans_cost(points, k, n_init=10):
    """Return the lowest sum of squared distances over `n_init` fits initialised with k-means++."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while (
            len(centres) < k
            and (sq_distances := find_nearest_centres(points, centres)[1]).any()
        ):
            centres.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        costs.append(
            find_nearest_centres(points, run_lloyd_kmeans(points, centres)[0])[1].sum()
        )
    return min(costs)
