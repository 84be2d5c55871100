"""Brute-force reference implementations of the library's algorithms, for small inputs."""

import math
from collections.abc import Iterable

import numpy as np


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> int:
    """Compute great-circle distance from unit vectors, independently of the library's formula."""
    a, b = (_to_unit_vector(*position) for position in ((lat1, lon1), (lat2, lon2)))
    return int(6371 * 2 * math.atan2(math.dist(a, b), math.dist(a, [-x for x in b])))


def mean_distances_km(positions: list) -> np.ndarray:
    """Return each position's mean distance to the others, without truncation."""
    vectors = np.array([_to_unit_vector(*position) for position in positions])
    diff_norms, sum_norms = (
        np.linalg.norm(vectors[:, None] + sign * vectors, axis=2) for sign in (-1, 1)
    )
    return 6371 * 2 * np.arctan2(diff_norms, sum_norms).sum(axis=1) / (len(vectors) - 1)


def _to_unit_vector(lat: float, lon: float) -> list[float]:
    lat, lon = math.radians(lat), math.radians(lon)
    return [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]


def components(vertices: Iterable[int], edges: Iterable[tuple]) -> list[tuple]:
    """Return each vertex with the minimum ID and size of its connected component."""
    groups = {vertex: {vertex} for vertex in vertices}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((vertex, min(group), len(group)) for vertex, group in groups.items())


def shortest_paths(edges: list[tuple], landmark) -> dict:
    """Return the minimum (length, hops) per vertex to ``landmark`` via (src, dst, length) edges."""
    distances = (
        {landmark: (0, 0)} if any(landmark in edge[:2] for edge in edges) else {}
    )
    while True:
        previous = dict(distances)
        for src, dst, length in edges:
            if dst in distances:
                candidate = (distances[dst][0] + length, distances[dst][1] + 1)
                distances[src] = min(distances.get(src, candidate), candidate)
        if distances == previous:
            return distances


def pagerank(edges: list[tuple]) -> dict:
    """Solve PageRank exactly and normalize the ranks to a mean of 1."""
    index = {
        vertex: i
        for i, vertex in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] += 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition, np.full(len(index), 0.15)
    )
    return dict(zip(index, ranks / ranks.mean()))


def reachable_within_hops(edges: list[tuple], hops: int) -> dict:
    """Map each vertex to the set of vertices reachable within ``hops``, including itself."""
    neighbors = {endpoint: {endpoint} for edge in edges for endpoint in edge}
    for src, dst in edges:
        neighbors[src].add(dst)
    reachable = {vertex: {vertex} for vertex in neighbors}
    for _ in range(hops):
        reachable = {
            v: set().union(*(neighbors[u] for u in seen))
            for v, seen in reachable.items()
        }
    return reachable


def ridge(x: np.ndarray, y: np.ndarray, reg_param: float) -> np.ndarray:
    """Fit a ridge regression and return the intercept and coefficients."""
    coefficients = np.zeros(x.shape[1])
    non_constant = np.ptp(x, axis=0) > 0
    if np.ptp(y) > 0 and non_constant.any():
        joint_cov = np.cov(
            np.column_stack([x[:, non_constant], y]), rowvar=False, bias=True
        )
        feature_cov = joint_cov[:-1, :-1]
        penalty = reg_param / y.std() * np.diag(np.diag(feature_cov))
        coefficients[non_constant] = np.linalg.solve(
            feature_cov + penalty, joint_cov[:-1, -1]
        )
    return np.array([y.mean() - x.mean(axis=0) @ coefficients, *coefficients])


def poisson(
    x: np.ndarray, y: np.ndarray, reg_param: float = 0, link: str = "log"
) -> np.ndarray:
    """Fit a Poisson regression with damped IRLS and return the intercept and coefficients.

    With the identity link, the solution must keep every prediction well above zero.
    """
    design = np.column_stack([np.ones(len(y)), x])
    y_scaled = y / y.mean()
    penalty = np.diag([0, *[reg_param * len(y)] * x.shape[1]])
    model = np.eye(design.shape[1])[0] * (link == "identity")
    for _ in range(300):
        mean = np.exp(design @ model) if link == "log" else design @ model
        dmu_deta = mean if link == "log" else 1
        score = design.T @ ((y_scaled - mean) * dmu_deta / mean) - penalty @ model
        model += (
            np.linalg.solve((design.T * dmu_deta**2 / mean) @ design + penalty, score)
            / 4
        )
    return (
        model + np.eye(len(model))[0] * np.log(y.mean())
        if link == "log"
        else model * y.mean()
    )


def poisson_cv_rmse(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, reg_param: float
) -> float:
    def compute_rmse(holdout: np.ndarray) -> float:
        model = poisson(x[~holdout], y[~holdout], reg_param)
        return errors(y[holdout], np.exp(predict(model, x[holdout])))["rmse"]

    return np.mean([compute_rmse(folds == fold) for fold in range(3)])


def glm_standard_errors(
    model: np.ndarray, x: np.ndarray, y: np.ndarray, clusters: np.ndarray, powers: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return model-based and cluster-robust standard errors for (variance, link) ``powers``."""
    (variance_power, link_power), eta = powers, predict(model, x)
    mean = eta ** (1 / link_power) if link_power else np.exp(eta)
    dmu_deta = mean / (link_power * eta) if link_power else mean
    std = mean ** (variance_power / 2)
    design = np.column_stack([np.ones(len(y)), x]) * (dmu_deta / std)[:, None]
    residuals = (y - mean) / std
    gram_inv = np.linalg.inv(design.T @ design)
    model_cov = gram_inv * (residuals @ residuals) / (len(y) - len(model))
    scores = np.array(
        [residuals[clusters == c] @ design[clusters == c] for c in set(clusters)]
    )
    clustered_cov = (
        gram_inv @ scores.T @ scores @ gram_inv * len(scores) / (len(scores) - 1)
    )
    return np.sqrt(np.diag(model_cov)), np.sqrt(np.diag(clustered_cov))


def predict(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    return model[0] + x @ model[1:]


def ridge_cv_rmse(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, reg_param: float
) -> float:
    def compute_rmse(holdout: np.ndarray) -> float:
        return errors(
            y[holdout], predict(ridge(x[~holdout], y[~holdout], reg_param), x[holdout])
        )["rmse"]

    return np.mean([compute_rmse(folds == fold) for fold in range(3)])


def errors(y: np.ndarray, predicted: np.ndarray) -> dict:
    mse = np.mean((y - predicted) ** 2)
    r2 = 1 - mse / y.var() if np.ptp(y) > 0 else None
    return {"mae": np.abs(y - predicted).mean(), "rmse": math.sqrt(mse), "r2": r2}


def relative_score_residual(
    model: np.ndarray, x: np.ndarray, y: np.ndarray, power: float = 1
) -> float:
    """Return the maximum relative residual of a log-link model's score equations."""
    mean = np.exp(predict(model, x))
    design = np.column_stack([np.ones(len(y)), x]) * mean[:, None] ** (1 - power)
    return np.max(np.abs((y - mean) @ design) / ((y + mean) @ np.abs(design)))
