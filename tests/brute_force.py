"""Single-machine reference implementations of the library's algorithms, for small inputs."""

import re

import numpy as np
import pandas as pd


def words(text: str) -> list[str]:
    """Tokenize the text and normalize it one word at a time."""
    tokens = []
    for word in " ".join(re.split("<[^<>]+>", text.lower())).split():
        if url_match := re.search("https?://", word):
            word = word[: url_match.start()] + "httpaddr"
        parts = (
            ["emailaddr"] if "@" in word[1:-1] else re.findall(r"[a-z]+|\d+|\$+", word)
        )
        tokens.append(
            "".join(
                "number" if p.isdecimal() else "dollar" if "$" in p else p
                for p in parts
            )
        )
    return [word for word in tokens if word]


class Counts:
    """Sparse count matrix over a vocabulary, supporting left and right multiplication by vectors."""

    __array_ufunc__ = None

    def __init__(self, counters, vocabulary):
        index = {term: i for i, term in enumerate(vocabulary)}
        entries = [
            (row, index[term], n)
            for row, counter in enumerate(counters)
            for term, n in counter.items()
            if term in index
        ]
        self.rows, self.columns, self.values = np.array(entries).T
        self.shape = len(counters), len(vocabulary)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def distances_to(self, other: "Counts"):
        """Yield each row's Euclidean distances to all rows of the other matrix."""
        squared_norms = np.bincount(other.rows, other.values**2, other.shape[0])
        inverted_index = pd.Series(other.rows).groupby(other.columns).indices
        entries_by_row = pd.Series(self.rows).groupby(self.rows).indices
        for row in range(self.shape[0]):
            squared_distances = squared_norms.copy()
            for entry in entries_by_row.get(row, ()):
                postings = inverted_index[self.columns[entry]]
                squared_distances += self.values[entry] ** 2
                squared_distances[other.rows[postings]] -= (
                    2 * self.values[entry] * other.values[postings]
                )
            yield np.sqrt(squared_distances)


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] <= 4:
        return np.sqrt([np.square(b - row).sum(axis=1) for row in a])
    return np.sqrt(
        np.maximum(
            np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T,
            0,
        )
    )


def nearest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each row's k nearest neighbors, breaking ties by lowest index."""
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distances, order, axis=1)


def distances_to_others(x: np.ndarray) -> np.ndarray:
    distances = pairwise_distances(x, x)
    np.fill_diagonal(distances, np.inf)
    return distances


def weighted_vote(labels: np.ndarray, distances: np.ndarray) -> np.ndarray:
    exact_match = distances == 0
    weights = np.where(
        exact_match.any(axis=1, keepdims=True),
        exact_match,
        1 / np.where(exact_match, 1, distances),
    )
    return ((weights * (2 * labels - 1)).sum(axis=1) > 1e-12).astype(int)


def contiguous_folds(strata: np.ndarray, k: int) -> np.ndarray:
    folds = np.empty(len(strata), int)
    for stratum in np.unique(strata):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(strata == stratum), k)
        ):
            folds[indices] = fold
    return folds


def impute_and_standardize(
    features: pd.DataFrame, train_mask: np.ndarray
) -> pd.DataFrame:
    """Apply median imputation and standard scaling, both fitted on the `train_mask` rows."""
    features = features.astype(float).replace([np.inf, -np.inf], np.nan)
    imputed = features.fillna(features[train_mask].dropna(axis=1, how="all").median())
    scaled = (imputed - imputed[train_mask].mean()) / imputed[train_mask].std(ddof=0)
    scaled.loc[:, imputed[train_mask].nunique() < 2] = 0.0
    return scaled


def rmse(labels, predictions) -> float:
    return np.sqrt(np.mean(np.square(np.asarray(labels) - np.asarray(predictions))))


def fit_ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, intercept: bool = True
) -> tuple[np.ndarray, float]:
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if intercept else (np.zeros(x.shape[1]), 0)
    )
    augmented = np.vstack([x - x_mean, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y_mean, np.zeros(x.shape[1])), rcond=1e-9
    )[0]
    return weights, y_mean - x_mean @ weights


def minimize(gradient, make_hessian_product, num_params: int) -> np.ndarray:
    """Minimize a convex function by finding the root of its gradient with Newton-CG."""
    params = np.zeros(num_params)
    for _ in range(200):
        residual = -gradient(params)
        if (gradient_norm := np.linalg.norm(residual)) < 1e-7:
            break
        hessian_product = make_hessian_product(params)
        step = np.zeros(num_params)
        direction = residual
        for _ in range(5 * num_params):
            hessian_direction = hessian_product(direction)
            prev_squared_norm = residual @ residual
            step_size = prev_squared_norm / (direction @ hessian_direction)
            step = step + step_size * direction
            residual = residual - step_size * hessian_direction
            if np.linalg.norm(residual) < 1e-3 * gradient_norm:
                break
            direction = residual + (residual @ residual) / prev_squared_norm * direction
        while gradient(params + step) @ step > -0.3 * gradient(params) @ step:
            step /= 2
        params = params + step
    return params


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(labels: np.ndarray, margins: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def logistic(
    x: np.ndarray | Counts, y: np.ndarray, reg_strength: float
) -> tuple[np.ndarray, float]:
    def margins(params):
        return x @ params[:-1] + params[-1]

    def backpropagate(residuals, params):
        return np.append(residuals @ x + reg_strength * params[:-1], residuals.sum())

    def make_hessian_product(params):
        variances = sigmoid(margins(params)) * sigmoid(-margins(params))
        return lambda v: backpropagate(variances * margins(v), v)

    solution = minimize(
        lambda w: backpropagate(sigmoid(margins(w)) - y, w),
        make_hessian_product,
        x.shape[1] + 1,
    )
    return solution[:-1], solution[-1]


def fit_softmax(x: np.ndarray, y: np.ndarray, reg_strength: float):
    """Fit L2-regularized softmax regression and return a function that predicts each row's class."""
    classes = np.unique(y)
    design_matrix = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], reg_strength), 1e-9)[:, None]

    def predict_proba(params):
        logits = design_matrix @ params.reshape(-1, len(classes))
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def gradient(params):
        return (
            design_matrix.T @ (predict_proba(params) - (y[:, None] == classes))
            + penalty * params.reshape(-1, len(classes))
        ).ravel()

    def make_hessian_product(params):
        p = predict_proba(params)

        def hessian_product(v):
            delta = p * (design_matrix @ v.reshape(-1, len(classes)))
            return (
                design_matrix.T @ (delta - p * delta.sum(axis=1, keepdims=True))
                + penalty * v.reshape(-1, len(classes))
            ).ravel()

        return hessian_product

    weights = minimize(
        gradient, make_hessian_product, design_matrix.shape[1] * len(classes)
    ).reshape(-1, len(classes))
    return lambda rows: classes[(rows @ weights[:-1] + weights[-1]).argmax(axis=1)]


def principal_axes(
    x: np.ndarray, variance_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fewest principal axes (as rows) explaining more than `variance_ratio`, and the variances of all axes."""
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    variances = singular_values**2 / (len(x) - 1)
    return (
        axes[: (variances.cumsum() / variances.sum() <= variance_ratio).sum() + 1],
        variances,
    )


def log_density(x_train: np.ndarray, x: np.ndarray) -> np.ndarray:
    covariance = np.cov(x_train.T, bias=True) + 1e-6 * np.eye(x.shape[1])
    centered = x - x_train.mean(axis=0)
    mahalanobis = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
    return -(mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2


def silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = pairwise_distances(x, x) @ membership
    cluster_sizes = membership.sum(axis=0)
    peer_counts = membership @ cluster_sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(peer_counts, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        peer_counts > 0,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def best_inertia(x: np.ndarray, k: int, runs: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = x[[rng.integers(len(x))]]
        min_sq_distances = pairwise_distances(centroids, x)[0] ** 2
        while len(centroids) < k:
            candidates = x[
                rng.choice(len(x), 5, p=min_sq_distances / min_sq_distances.sum())
            ]
            candidate_sq_distances = np.minimum(
                min_sq_distances, pairwise_distances(candidates, x) ** 2
            )
            best = candidate_sq_distances.sum(axis=1).argmin()
            centroids = np.vstack([centroids, candidates[best]])
            min_sq_distances = candidate_sq_distances[best]
        prev_clusters = None
        while not np.array_equal(
            prev_clusters, clusters := pairwise_distances(x, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [x[clusters == c].mean(axis=0) for c in np.unique(clusters)]
            )
            prev_clusters = clusters
        inertias.append(np.square(x - centroids[clusters]).sum())
    return min(inertias)


def greedy_tree_impurity(
    x: np.ndarray, y: np.ndarray, max_leaves: int, max_depth: int
) -> float:
    """Return the row-weighted Gini impurity of a binary decision tree grown best-first."""

    def impurity(positives, size):
        return 2 * positives * (size - positives) / size

    def find_best_split(rows, depth):
        best_split = (0.0, None, None)
        for column in x[rows].T if depth < max_depth and len(rows) > 1 else ():
            order = rows[np.argsort(column)]
            positives = y[order].cumsum()[:-1]
            sizes = np.arange(1, len(rows))
            total = y[rows].sum()
            gains = (
                impurity(total, len(rows))
                - impurity(positives, sizes)
                - impurity(total - positives, len(rows) - sizes)
            )
            gains[np.diff(np.sort(column)) == 0] = 0
            if gains.max() > best_split[0]:
                best_split = (gains.max(), *np.split(order, [gains.argmax() + 1]))
        return best_split

    leaves = [(np.arange(len(x)), 0)]
    while len(leaves) < max_leaves:
        leaf_index, (gain, left, right) = max(
            enumerate(find_best_split(*leaf) for leaf in leaves), key=lambda s: s[1][0]
        )
        if not gain:
            break
        depth = leaves.pop(leaf_index)[1] + 1
        leaves += [(left, depth), (right, depth)]
    return sum(impurity(y[rows].sum(), len(rows)) for rows, _ in leaves) / len(x)
