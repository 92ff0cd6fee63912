"""Brute-force NumPy and pandas reference implementations of the numerical operators."""

import math
import time

import numpy as np
import pandas as pd


def t_quantile_975(dof: float) -> float:
    """Compute the 97.5% quantile of Student's t-distribution by numerical integration."""
    t = np.linspace(0, 13, 2_600_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * (1 + t * t / dof) ** (-(dof + 1) / 2)
    cumulative_mass = np.concatenate(
        [[0], np.cumsum(density[1:] + density[:-1]) * t[1] / 2]
    )
    return float(np.interp(0.475, cumulative_mass, t))


def smoother_matrix(x: np.ndarray, positions: np.ndarray, span: float) -> np.ndarray:
    """Return the local linear regression weights: a row per position, a column per observation."""
    x = np.asarray(x, float)
    k = max(1, math.floor(span * len(x) + 1e-9))
    rows = []
    for position in np.clip(positions, x.min(), x.max()):
        distance = np.abs(x - position)
        bandwidth = np.sort(distance)[k - 1]
        if len(set(x[distance < bandwidth])) < 2:
            is_nearest = distance == distance.min()
            rows.append(is_nearest / is_nearest.sum())
        else:
            sqrt_weights = np.sqrt(
                np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
            )
            design = np.column_stack(
                [sqrt_weights, sqrt_weights * (x - position) / bandwidth]
            )
            rows.append(np.linalg.pinv(design)[0] * sqrt_weights)
    return np.array(rows)


def smooth_trend(
    points: pd.DataFrame, x: str, y: str, span: float = 0.2
) -> pd.DataFrame:
    hat_matrix = smoother_matrix(points[x], points[x], span)
    fit = hat_matrix @ points[y]
    dof = len(points) - np.trace(hat_matrix)
    se = np.sqrt(((points[y] - fit) ** 2).sum() / dof * (hat_matrix**2).sum(axis=1))
    margin = se * t_quantile_975(dof)
    return points.assign(fit=fit, se_fit=se, fit_lo=fit - margin, fit_hi=fit + margin)


def linear_trend(points: pd.DataFrame, x: str, y: str) -> pd.DataFrame:
    design = np.column_stack([np.ones(len(points)), points[x]])
    hat_matrix = design @ np.linalg.pinv(design)
    fit = hat_matrix @ points[y] if len(points) > 1 else np.nan
    dof, margin = len(points) - 2, np.nan
    if dof > 0:
        margin = np.sqrt(
            ((points[y] - fit) ** 2).sum() / dof * np.diag(hat_matrix)
        ) * t_quantile_975(dof)
    return points.assign(fit=fit, fit_lo=fit - margin, fit_hi=fit + margin)


def biases(ratings: pd.DataFrame, mu: float, lam: float) -> tuple[pd.Series, pd.Series]:
    by_item = (ratings.rating - mu).groupby(ratings.item_id)
    item_bias = by_item.sum() / (by_item.size() + lam)
    by_user = (ratings.rating - mu - ratings.item_id.map(item_bias)).groupby(
        ratings.user_id
    )
    return item_bias, by_user.sum() / (by_user.size() + lam)


def baseline(df: pd.DataFrame, train: pd.DataFrame, mu: float, lam: float) -> pd.Series:
    item_bias, user_bias = biases(train, mu, lam)
    return mu + df.item_id.map(item_bias) + df.user_id.map(user_bias)


def predictions(
    train: pd.DataFrame, test: pd.DataFrame, lam: float, span: float
) -> pd.DataFrame:
    """Compute the full model's terms for ``test``. Both inputs need a ``release_year`` column."""
    mu = train.rating.mean()
    max_year = time.gmtime(train.ts.max()).tm_year

    def round_to_week(df: pd.DataFrame) -> pd.Series:
        return (df.ts.fillna(train.ts.max()) + 43_200) // 604_800 * 604_800 + 259_200

    def popularity_rate(df: pd.DataFrame) -> pd.Series:
        age = max_year - df.release_year.astype(float)
        return (df.item_id.map(df.item_id.value_counts()) / age).round().where(age > 0)

    def predict_uncorrected(df: pd.DataFrame) -> pd.Series:
        weeks, week_index = np.unique(round_to_week(df), return_inverse=True)
        week_effect = (
            smoother_matrix(weekly_residuals.index, weeks, span) @ weekly_residuals
        )
        return baseline(df, train, mu, lam) + week_effect[week_index]

    weekly_residuals = (
        (train.rating - baseline(train, train, mu, lam))
        .groupby(round_to_week(train))
        .mean()
    )
    errors = (predict_uncorrected(train).clip(0.5, 5) - train.rating).groupby(
        [popularity_rate(train), train.item_id]
    )
    error_by_rate = errors.mean().groupby(level=0).mean()
    coeffs = (
        np.polyfit(error_by_rate.index, error_by_rate, 1)
        if len(error_by_rate) > 1
        else [0, error_by_rate.sum()]
    )
    terms = test.assign(
        week=round_to_week(test),
        popularity_rate=popularity_rate(test),
        uncorrected=predict_uncorrected(test),
    )
    return terms.assign(
        total=terms.uncorrected
        - (coeffs[0] * popularity_rate(test) + coeffs[1]).fillna(0)
    )


def rmse(errors: pd.Series | np.ndarray) -> float:
    return math.sqrt((errors**2).mean())


def lowest_k_means_cost(points: np.ndarray, k: int, searches: int = 30) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(searches):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)
