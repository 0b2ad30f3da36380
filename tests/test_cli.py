"""End-to-end CLI tests, from raw CSV input to report output."""

from decimal import Decimal

import pytest

from tallystar.cli import main
from tallystar.plans.catalog import JOBS
from tallystar.plans.credit.applications import APPLICATIONS
from tallystar.plans.credit.model import ApprovalModel, get_labelled_applications
from tests.comparison import assert_rows_equal

# Synthetic exports with no line numbers or extract dates, plus an extra column that the warehouse ignores.
CSV_EXPORTS = {
    "shop_customers": "customer_id,nickname,customer_zip_code_prefix,customer_city,customer_state\nc,x,01,Avila,AA",
    "shop_sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns,01,Avila,AA",
    "shop_geolocation": "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,"
    "geolocation_city,geolocation_state",
    "shop_products": "product_id,product_category_name,product_name_lenght,product_description_lenght,"
    "product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm\np,casa,1,2,,4,5,6,7",
    "shop_orders": "order_id,customer_id,order_status,order_purchase_timestamp\no,c,sent,2018-02-03 04:05:06",
    "shop_order_items": "order_id,order_item_id,product_id,seller_id,price,freight_value\no,1,p,s,9.50,1\no,1,p,s,1,1",
    "shop_reviews": 'review_id,order_id,review_score,review_comment_message,review_creation_date\nr,o,5,"a\nb",',
}


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="staff_records.parquet"):
        main(["run", "salary_predictions", "--source", str(tmp_path)])


def test_report_fails_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no star"):
        main(["report", "revenue_by_city", "--warehouse", str(tmp_path)])


def test_fails_fast_when_output_directory_is_not_empty(spark, tmp_path):
    (tmp_path / "result").mkdir()
    with pytest.raises(SystemExit, match="not empty"):
        main(
            [
                "run",
                "salary_predictions",
                "--source",
                "nowhere",
                "--output",
                str(tmp_path),
            ]
        )


def test_job_writes_result_alongside_output_tables(spark, awkward, tmp_path):
    main(["run", "survey_clean_load", "--source", awkward, "--output", str(tmp_path)])
    valid_df, removed_df, result_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("interviews", "removed", "result")
    )
    assert valid_df.count() == result_df.count()
    assert (
        valid_df.count() + removed_df.count()
        == spark.read.parquet(f"{awkward}/finance_survey.parquet").count()
    )
    assert not any(column.startswith("q") for column in valid_df.columns)


def test_tuned_model_is_refitted_on_all_labelled_rows(spark, awkward, tmp_path):
    main(["train", "--source", awkward, "--model", str(tmp_path), "--tuned"])
    labelled_df = get_labelled_applications(APPLICATIONS.read(spark, awkward))
    assert ApprovalModel.load(spark, str(tmp_path)).classifier.n == labelled_df.count()


def test_rebuild_twice_then_load_and_report(spark, tmp_path):
    for name, text in CSV_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    warehouse_args = ["--warehouse", f"{tmp_path}/star"]
    for command, load_date in (
        ("rebuild", "2019-02-01"),
        ("rebuild", "2019-01-01"),
        ("load", "2019-01-02"),
    ):
        main([command, "--source", str(tmp_path), *warehouse_args, "--date", load_date])
    main(
        ["report", "revenue_by_city", *warehouse_args, "--output", f"{tmp_path}/report"]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report/result"), [("Avila", Decimal("10.50"))]
    )
