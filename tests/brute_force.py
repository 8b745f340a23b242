"""Naive reference implementations of the numerical methods, used to test the optimised ones."""

import numpy as np


def boxcox_llf(values: np.ndarray, lmbda: float) -> float:
    # Omit the Box-Cox "- 1" term: it loses precision and does not affect the variance.
    transformed = np.log(values) if lmbda == 0 else values**lmbda / lmbda
    return (lmbda - 1) * np.log(values).sum() - len(values) / 2 * np.log(
        transformed.var()
    )


def best_lambda(values: np.ndarray) -> float:
    values = values[values > 0]
    values = values / np.median(values)
    low, high = -2.0, 2.0
    while high - low > 1e-7:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        if boxcox_llf(values, left) < boxcox_llf(values, right):
            low = left
        else:
            high = right
    return low


def seasonal_difference(values: np.ndarray) -> np.ndarray:
    indices = range(8, len(values))
    return np.array(
        [values[t] - values[t - 1] - values[t - 7] + values[t - 8] for t in indices]
    )


def predict_seasonal(
    sales, regressors, n_observed, intercept, betas, theta, seasonal_theta
) -> np.ndarray:
    """Return predictions from index 8 onward, forecasting out of sample from ``n_observed``."""
    y = list(sales)
    e = [0.0] * len(sales)
    predictions = []
    for t, exog_term in enumerate(seasonal_difference(regressors @ betas), 8):
        ma_term = (
            theta * e[t - 1]
            + seasonal_theta * e[t - 7]
            + theta * seasonal_theta * e[t - 8]
        )
        predictions.append(
            y[t - 1] + y[t - 7] - y[t - 8] + intercept + exog_term + ma_term
        )
        if t < n_observed:
            e[t] = y[t] - predictions[-1]
        else:
            y[t] = predictions[-1]
    return np.array(predictions)


def best_seasonal_loglik(
    sales: np.ndarray, regressors: np.ndarray, grid_size: int = 67
) -> float:
    """Return the maximum conditional log-likelihood over a uniform grid of both MA coefficients."""
    axis = np.linspace(-0.99, 0.99, grid_size)
    theta, seasonal_theta = (grid.reshape(-1, 1) for grid in np.meshgrid(axis, axis))
    differenced = seasonal_difference(np.column_stack([regressors, sales]))
    matrix = np.column_stack([np.ones(len(differenced)), differenced])
    e = [np.zeros((len(theta), matrix.shape[1]))] * 8
    for row in matrix:
        e.append(
            row
            - theta * e[-1]
            - seasonal_theta * e[-7]
            - theta * seasonal_theta * e[-8]
        )
    variances = []
    for filtered in np.array(e[8:]).swapaxes(0, 1):
        design, target = filtered[:, :-1], filtered[:, -1]
        variances.append(
            np.mean((target - design @ np.linalg.lstsq(design, target)[0]) ** 2)
        )
    return -len(matrix) / 2 * (np.log(2 * np.pi * min(variances)) + 1)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
