"""Credit approval model. Imputation, encoding and scaling are fitted on training rows only to avoid data leakage."""

import json
import logging
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.operators.classification import (
    GridSearchResult,
    LogisticModel,
    StoppingCriteria,
    confusion_matrix,
    grid_search_cv,
    logistic_fit,
    logistic_predict,
)
from tallystar.operators.features import (
    Preparation,
    held_out_rows,
    train_test_split,
    training_rows,
)
from tallystar.operators.filters import filter_isin
from tallystar.plans.credit.applications import (
    APPROVED,
    FEATURES,
    REFUSED,
    STATUS,
    clean_applications,
)
from tallystar.plans.reporting import report_summary
from tallystar.sources.files import FileSystem

log = logging.getLogger(__name__)

TEST_SIZE, SPLIT_SEED = 0.33, 42
# Hyperparameter grid of convergence tolerances and iteration limits.
TUNING_GRID = [
    StoppingCriteria(tol, max_iter)
    for tol, max_iter in product((0.01, 0.001, 0.0001), (100, 150, 200))
]


def is_approved() -> Column:
    """Return the boolean target column, which is true for approved applications."""
    return col(STATUS) == APPROVED


def get_labelled_applications(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned applications that were approved or refused, with only the columns the model uses."""
    return clean_applications(
        filter_isin(raw_df, STATUS, [APPROVED, REFUSED]).select(
            "line_no", *FEATURES, STATUS
        )
    )


def split_applications(raw_df: DataFrame) -> DataFrame:
    """Return the labelled applications with a ``split`` column set to ``train`` or ``test``."""
    return train_test_split(
        get_labelled_applications(raw_df), "line_no", TEST_SIZE, SPLIT_SEED
    )


@dataclass(frozen=True)
class ApprovalModel:
    """Fitted preprocessing and logistic regression classifier for scoring applications."""

    preparation: Preparation
    classifier: LogisticModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ApprovalModel":
        """Fit the preprocessing and the classifier on cleaned, labelled rows."""
        preparation = Preparation.fit(train_df, FEATURES)
        return cls(
            preparation, logistic_fit(preparation.transform(train_df), is_approved())
        )

    def score(self, applications_df: DataFrame) -> DataFrame:
        """Score cleaned applications, replacing their features with ``p_approved`` and ``predicted``."""
        scored_df = logistic_predict(
            self.preparation.transform(applications_df),
            self.classifier,
            APPROVED,
            REFUSED,
        )
        return scored_df.withColumnRenamed("probability", "p_approved").drop("features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.preparation.save(spark, folder)
        FileSystem(spark, folder).write_text(
            f"{folder}/classifier.json", json.dumps(asdict(self.classifier))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ApprovalModel":
        """Load a model written by ``save``."""
        classifier = LogisticModel(
            **json.loads(
                FileSystem(spark, folder).read_text(f"{folder}/classifier.json")
            )
        )
        return cls(Preparation.load(spark, folder), classifier)


def score_test_set(raw_df: DataFrame) -> DataFrame:
    """Fit on the training rows and score the test rows."""
    split_df = split_applications(raw_df)
    scored_df = ApprovalModel.fit(training_rows(split_df)).score(
        held_out_rows(split_df)
    )
    return scored_df.select("line_no", STATUS, "p_approved", "predicted")


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy for scored, labelled applications."""
    matrix_df = confusion_matrix(
        predictions_df, STATUS, "predicted", [APPROVED, REFUSED]
    )
    return matrix_df.withColumnRenamed("count", "applications")


def predict_approvals(raw_df: DataFrame, output: str) -> DataFrame:
    """Train the model and return test set predictions, writing their ``confusion_matrix`` and accuracy."""
    predictions_df = score_test_set(raw_df)
    report_summary(evaluate(predictions_df), output, "confusion_matrix")
    return predictions_df


def tune(raw_df: DataFrame) -> GridSearchResult:
    """Grid search the solver settings with five-fold cross-validation, and refit the best on all labelled rows."""
    search = grid_search_cv(
        get_labelled_applications(raw_df),
        FEATURES,
        is_approved(),
        "line_no",
        TUNING_GRID,
    )
    log.info(
        "Best mean accuracy %s, with %s", search.mean_accuracy[search.best], search.best
    )
    return search


def train_and_save(raw_df: DataFrame, folder: str, *, tuned: bool = False) -> None:
    """Fit a model on the training rows and save it. If ``tuned``, save the refitted grid search model instead."""
    if tuned:
        search = tune(raw_df)
        model = ApprovalModel(search.preparation, search.model)
    else:
        model = ApprovalModel.fit(training_rows(split_applications(raw_df)))
    model.save(raw_df.sparkSession, folder)
