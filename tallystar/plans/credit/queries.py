"""Credit application jobs that take a SparkSession and the raw data folder."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, row_number

from tallystar.functions.names import alias_expressions, stack_rows
from tallystar.operators.cleaning import (
    fill_missing,
    impute_mean,
    impute_mode,
    nan_to_null,
    sentinel_to_null,
)
from tallystar.operators.columns import drop_columns
from tallystar.operators.features import (
    Preparation,
    label_encode,
    learn_labels,
    training_rows,
)
from tallystar.operators.ordering import head_rows, tail_rows
from tallystar.operators.profile import (
    count_distinct,
    describe_numeric,
    ranked_value_counts,
    merge_summaries,
    profile_table,
)
from tallystar.plans.credit import model
from tallystar.plans.credit.applications import (
    APPLICATIONS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    FIELDS,
    MISSING_MARKER,
    NUMERIC_COLUMNS,
    STATUS,
    clean_applications,
)
from tallystar.scratch import new_scratch_path
from tallystar.sources.literals import create_inline_table


def _read_clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    return clean_applications(APPLICATIONS.read(spark, folder))


def application_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's type and present, missing and distinct counts. Unparseable text counts as present."""
    fields_df = nan_to_null(
        sentinel_to_null(
            drop_columns(APPLICATIONS.read(spark, folder), "line_no"), MISSING_MARKER
        )
    )
    info_df = profile_table(fields_df)
    profile_df = merge_summaries(info_df, count_distinct(fields_df, FIELDS)).fillna(
        {"distinct_values": 0}
    )
    return profile_df.select(
        *info_df.drop("total_missing").columns, "distinct_values", "total_missing"
    )


def application_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric columns."""
    return describe_numeric(_read_clean_applications(spark, folder), NUMERIC_COLUMNS)


def application_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for each categorical column, ranked by descending frequency."""
    return ranked_value_counts(
        _read_clean_applications(spark, folder), [*CATEGORICAL_COLUMNS, STATUS]
    )


def application_head_tail(
    spark: SparkSession, folder: str, head: int = 5, tail: int = 17
) -> DataFrame:
    """Preview the first and last rows of the raw file, numbering the head and tail separately."""
    applications_df = APPLICATIONS.read(spark, folder).select(
        "line_no", "gender", "age", "income", STATUS
    )
    head_df = head_rows(applications_df, head, "line_no").withColumn(
        "side", lit("head")
    )
    tail_df = tail_rows(applications_df, tail, "line_no").withColumn(
        "side", lit("tail")
    )
    position = row_number().over(Window.partitionBy("side").orderBy("line_no"))
    return head_df.union(tail_df).select(
        "side", position.alias("position"), *applications_df.columns
    )


def impute_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric columns with the mean and categorical columns with the mode. The label is never imputed."""
    return impute_mean(
        impute_mode(_read_clean_applications(spark, folder), CATEGORICAL_COLUMNS),
        NUMERIC_COLUMNS,
    )


def encode_application_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the mode-imputed categorical columns and the target, assigning codes in sorted order."""
    categorical_df = _read_clean_applications(spark, folder).select(
        "line_no", *CATEGORICAL_COLUMNS, STATUS
    )
    labels = learn_labels(categorical_df, [*CATEGORICAL_COLUMNS, STATUS])
    return label_encode(
        fill_missing(
            categorical_df, {name: labels[name].mode for name in CATEGORICAL_COLUMNS}
        ),
        labels,
    )


def application_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled application's split, label (0 approved, 1 refused) and scaled features."""
    split_df = model.split_applications(APPLICATIONS.read(spark, folder))
    features_df = Preparation.fit(training_rows(split_df), FEATURES).transform(split_df)
    return features_df.select(
        "line_no",
        "split",
        (~model.is_approved()).cast("int").alias("label"),
        "features",
    )


def credit_approval_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the approval probability and predicted decision for each application in the test set."""
    return model.predict_approvals(
        APPLICATIONS.read(spark, folder), output or new_scratch_path(spark, "approvals")
    )


def credit_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and accuracy on the test set."""
    return model.evaluate(model.score_test_set(APPLICATIONS.read(spark, folder)))


def credit_logistic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted intercept and weights, with the objective value on the training set."""
    train_df = training_rows(model.split_applications(APPLICATIONS.read(spark, folder)))
    fitted_model = model.ApprovalModel.fit(train_df)
    classifier = fitted_model.classifier
    terms = [
        ("intercept", classifier.intercept),
        *zip_longest(FEATURES, classifier.weights, fillvalue=0.0),
    ]
    fit_metrics = alias_expressions(
        n_train=count("*"), objective=classifier.objective(model.is_approved())
    )
    return (
        fitted_model.preparation.transform(train_df)
        .agg(*fit_metrics)
        .select(stack_rows(["term", "weight"], terms), "*")
    )


def credit_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validated accuracy of each hyperparameter combination and flag the best one."""
    search = model.tune(APPLICATIONS.read(spark, folder))
    rows = [
        (
            params.tol,
            params.max_iter,
            search.model.n,
            mean_accuracy,
            params == search.best,
        )
        for params, mean_accuracy in search.mean_accuracy.items()
    ]
    schema = {
        "tol": "double",
        "max_iter": "int",
        "n_rows": "bigint",
        "mean_accuracy": "double",
        "is_best": "boolean",
    }
    return create_inline_table(spark, rows, schema)
