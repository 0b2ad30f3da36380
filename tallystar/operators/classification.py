"""Binary logistic regression with MLlib, evaluation metrics, and hyperparameter tuning by cross-validation.

Inputs have an array column ``features``. The positive class is given as a condition on the other columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    when,
    xxhash64,
)

from tallystar.functions.names import (
    ColumnOrName,
    column,
    alias_expressions,
    stack_rows,
)
from tallystar.operators.constraints import ConstraintError
from tallystar.operators.features import Preparation
from tallystar.operators.sequence import add_row_numbers
from tallystar.scratch import checkpoint
from tallystar.session import run_in_parallel


@dataclass(frozen=True)
class StoppingCriteria:
    """Solver stopping criteria: the objective improves by less than ``tol``, or ``max_iter`` is reached."""

    tol: float
    max_iter: int


TO_CONVERGENCE = StoppingCriteria(tol=1e-9, max_iter=1000)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model fitted on ``n`` rows in ``iterations`` steps, with weights in feature order."""

    weights: Sequence[float]
    intercept: float
    n: int
    iterations: int

    def margin(self) -> Column:
        """Return the log odds of the positive class."""
        terms = " + ".join(
            f"{weight!r}D * features[{i}]" for i, weight in enumerate(self.weights)
        )
        return expr(terms or "0D") + self.intercept

    def probability(self) -> Column:
        """Return the probability of the positive class."""
        return 1 / (1 + exp(-self.margin()))

    def objective(self, positive: Column, c: float = 1.0) -> Column:
        """Return the training objective as an aggregate: ``c * sum(log loss) + sum(weights ** 2) / 2``."""
        neg_margin = when(positive, -1.0).otherwise(1.0) * self.margin()
        loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
        return (
            c * coalesce(F.sum(loss), lit(0.0))
            + sum(weight * weight for weight in self.weights) / 2
        )


def _prepare_training_data(
    train_df: DataFrame, positive: Column
) -> tuple[DataFrame, int]:
    """Return checkpointed training data in MLlib format and its row count. Raise on missing or non-finite features."""
    # arrays_overlap returns null if nothing matches and the array contains a null, so this catches missing features too.
    has_non_finite = arrays_overlap("features", lit([math.nan, math.inf, -math.inf]))
    vector = when(~has_non_finite, array_to_vector("features"))
    examples = checkpoint(
        train_df.select(
            *alias_expressions(label=positive.cast("double"), features=vector)
        )
    )
    n, n_valid = examples.agg(count("*"), count("features")).first()
    if n_valid < n:
        raise ConstraintError(
            f"{n - n_valid} of {n} training rows have a missing or non-finite feature"
        )
    return examples, n


def _fit(
    examples: DataFrame, n: int, stopping: StoppingCriteria, c: float = 1.0
) -> LogisticModel:
    if n == 0:
        return LogisticModel([], 0.0, 0, 0)
    # MLlib minimises the mean loss, so the penalty is divided by the number of rows.
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / (c * n),
        standardization=False,
        tol=stopping.tol,
        maxIter=stopping.max_iter,
    )
    model = estimator.fit(examples)
    return LogisticModel(
        model.coefficients.toArray().tolist(),
        model.intercept,
        n,
        model.summary.totalIterations,
    )


def logistic_fit(
    train_df: DataFrame,
    positive: Column,
    c: float = 1.0,
    stopping: StoppingCriteria = TO_CONVERGENCE,
) -> LogisticModel:
    """Fit with an L2 penalty on the weights, but not the intercept. A larger ``c`` means a weaker penalty."""
    return _fit(*_prepare_training_data(train_df, positive), stopping, c)


def logistic_predict(
    df: DataFrame, model: LogisticModel, positive_label: object, negative_label: object
) -> DataFrame:
    """Add the positive class ``probability`` and the ``predicted`` label, which is positive above 0.5."""
    scored = df.withColumn("probability", model.probability())
    return scored.withColumn(
        "predicted",
        when(col("probability") > 0.5, positive_label).otherwise(negative_label),
    )


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of rows predicted correctly."""
    return avg((column(actual) == column(predicted)).cast("double"))


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, classes: Sequence[object]
) -> DataFrame:
    """Return the ``count`` of every class pair, including zeros, with ``actual_total`` and the overall ``accuracy``."""
    y_true, y_pred = column(actual), column(predicted)
    cells = [
        (
            label,
            pred,
            count_if((y_true == label) & (y_pred == pred)),
            count_if(y_true == label),
            accuracy(y_true, y_pred),
        )
        for label, pred in product(classes, repeat=2)
    ]
    return df.agg(
        stack_rows(["actual", "predicted", "count", "actual_total", "accuracy"], cells)
    )


def assign_stratified_folds(
    df: DataFrame, stratum: ColumnOrName, key: str, num_folds: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin within each stratum, ordered by a hash of the unique key."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    numbered = add_row_numbers(
        df, [stratum, xxhash64(lit(seed), column(key)), key], "fold", start=0
    )
    return numbered.withColumn("fold", (col("fold") % num_folds).cast("int"))


@dataclass(frozen=True)
class GridSearchResult:
    """The mean validation accuracy of each setting, the best setting, and its model refitted on all rows."""

    mean_accuracy: dict[StoppingCriteria, float | None]
    best: StoppingCriteria
    preparation: Preparation
    model: LogisticModel


def _fit_by_max_iter(
    examples: DataFrame, n: int, settings: Sequence[StoppingCriteria]
) -> dict[StoppingCriteria, LogisticModel]:
    """Fit settings that share a tolerance, reusing a model that converged early for every higher ``max_iter``."""
    models = {}
    converged_model = None
    for setting in sorted(settings, key=lambda setting: setting.max_iter):
        models[setting] = converged_model or _fit(examples, n, setting)
        if models[setting].iterations < setting.max_iter:
            converged_model = models[setting]
    return models


def _evaluate_fold(
    dealt: DataFrame,
    fold: int,
    features: Sequence[str],
    positive: Column,
    grid: Sequence[StoppingCriteria],
) -> Sequence[float | None]:
    """Return each setting's accuracy on one fold, fitting both preprocessing and models on the other folds."""
    is_validation = col("fold") == fold
    prepared = Preparation.fit(dealt.filter(~is_validation), features).transform(dealt)
    fit = partial(
        _fit_by_max_iter,
        *_prepare_training_data(prepared.filter(~is_validation), positive),
    )
    by_tolerance = [
        [setting for setting in grid if setting.tol == tol]
        for tol in {setting.tol for setting in grid}
    ]
    results = run_in_parallel(
        dealt.sparkSession, [partial(fit, settings) for settings in by_tolerance]
    )
    models = {setting: model for result in results for setting, model in result.items()}
    return (
        prepared.filter(is_validation)
        .agg(*[accuracy(positive, models[setting].margin() > 0) for setting in grid])
        .first()
    )


def grid_search_cv(
    df: DataFrame,
    features: Sequence[str],
    positive: Column,
    key: str,
    grid: Sequence[StoppingCriteria],
    num_folds: int = 5,
) -> GridSearchResult:
    """Cross-validate every setting on the same stratified folds, split before preprocessing, then refit the best.

    Ties go to the cheapest setting: the lowest ``max_iter``, then the highest ``tol``.
    """
    folds_df = assign_stratified_folds(df, positive, key, num_folds)
    jobs = [
        partial(_evaluate_fold, folds_df, fold, features, positive, grid)
        for fold in range(num_folds)
    ]
    preparation, *fold_scores = run_in_parallel(
        df.sparkSession, [partial(Preparation.fit, folds_df, features), *jobs]
    )
    # With fewer rows than folds, some folds are empty and have no accuracy.
    valid_scores = [scores for scores in fold_scores if scores[0] is not None]
    means = dict.fromkeys(grid) | dict(zip(grid, map(fmean, zip(*valid_scores))))
    best = max(
        grid,
        key=lambda setting: (means[setting] or 0.0, -setting.max_iter, setting.tol),
    )
    return GridSearchResult(
        means,
        best,
        preparation,
        logistic_fit(preparation.transform(folds_df), positive, stopping=best),
    )
