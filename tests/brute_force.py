"""Unoptimized reference implementations of the statistics, using different algorithms from the library's."""

import math

import numpy as np
import pandas as pd

from tests.comparison import connect


def run_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value using the finite series of Abramowitz and Stegun, 26.7.3 and 26.7.4."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    total = 0.0
    term = math.cos(angle) if dof % 2 else 1.0
    for power in range(dof % 2, dof - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return 1 - (
        2 / math.pi * (angle + math.sin(angle) * total)
        if dof % 2
        else math.sin(angle) * total
    )


def reported(p_value: float) -> float:
    """Round p-values below 1e-9 to zero, as the library does."""
    return 0.0 if p_value < 1e-9 else p_value


def student_t_critical_value(confidence: float, dof: int) -> float:
    """Find the two-sided critical value by inverting ``student_t_p_value`` with bisection."""
    low, high = 0.0, 1e4
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if student_t_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return low


def correlation_test(x: np.ndarray, y: np.ndarray) -> tuple[int, float, float, bool]:
    """Return the sample size, Pearson's r, its p-value and whether it is significant at the 5% level."""
    n, r = len(x), float(np.corrcoef(x, y)[0, 1])
    p_value = reported(student_t_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2))
    return n, r, p_value, p_value <= 0.05


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Build a design matrix by prepending an intercept column to one or more predictors."""
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit an OLS model and return the coefficients, residuals and classical coefficient covariance matrix."""
    design = with_intercept(x)
    pseudoinverse = np.linalg.pinv(design)
    residuals = y - design @ (pseudoinverse @ y)
    return (
        pseudoinverse @ y,
        residuals,
        residuals
        @ residuals
        / (len(y) - design.shape[1])
        * pseudoinverse
        @ pseudoinverse.T,
    )


def compute_trend_line(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Return 100 points on the regression line with the 95% confidence band for the mean response."""
    coefficients, _, covariance = fit_least_squares(x, y)
    grid = with_intercept(np.linspace(x.min(), x.max(), 100))
    fitted = grid @ coefficients
    margin = student_t_critical_value(0.95, len(x) - 2) * np.sqrt(
        ((grid @ covariance) * grid).sum(axis=1)
    )
    return list(
        zip(range(1, 101), grid[:, 1], fitted, fitted - margin, fitted + margin)
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return the intercept and weights."""
    design = with_intercept(features)
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = predict_probabilities(weights, features)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def predict_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the predicted probabilities of the positive class."""
    return (1 + np.tanh(with_intercept(features) @ weights / 2)) / 2


def logistic_objective(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> float:
    """Return the total log loss plus an L2 penalty of half the squared weights, excluding the intercept."""
    logits = with_intercept(features) @ weights
    return float(
        np.logaddexp(0, np.where(labels, -logits, logits)).sum()
        + weights[1:] @ weights[1:] / 2
    )
