"""Tests for file readers and writers, and for the commit semantics of stored tables."""

import json
import random
from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from tallystar.plans.access.codebook import INTERVIEWS
from tallystar.plans.catalog import JOBS
from tallystar.plans.credit.applications import APPLICATIONS
from tallystar.plans.indicators.panel import PANEL
from tallystar.plans.salary.study import STAFF
from tallystar.plans.warehouse.shop import ORDER_ITEMS
from tallystar.scratch import new_scratch_path, get_shared_dir
from tallystar.sources.csv import scan_csv, scan_csv_headerless, write_csv
from tallystar.sources.database import configured_database
from tallystar.sources.geojson import scan_boundaries
from tallystar.sources.literals import build_date_spine
from tallystar.sources.parquet import publish, write_clustered
from tallystar.sources.tables import ParquetTable, TableSpec, scan_table
from tests.comparison import assert_rows_equal

NOTES = TableSpec(
    "notes",
    {"id": "bigint", "title": "string", "body": "string"},
    ("id",),
    ("title",),
    long_text=("body",),
)


def test_csv_round_trip_preserves_values_except_empty_strings(table, spread, tmp_path):
    # Synthetic strings covering CSV quoting and parsing edge cases.
    texts = [
        "a\r\nb",
        "\n",
        "\r",
        " x ",
        '"',
        '\\"',
        "a\\",
        ",",
        "#x",
        "\t",
        "\0",
        "\U0001f600",
        "y" * 50000,
        None,
        "",
    ]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123456)
    df = table(
        "text string, n int, at timestamp_ntz",
        *[(text, n, timestamp) for n, text in enumerate(texts)],
    )
    write_csv(df, f"{tmp_path}/out")
    expected = [(text or None, n, timestamp) for n, text in enumerate(texts)]
    assert_rows_equal(scan_csv(spread, f"{tmp_path}/out", dict(df.dtypes)), expected)


@pytest.mark.parametrize("line_break", ["\r", "\n", "\r\n"])
def test_line_break_in_first_field_is_not_treated_as_line_separator(
    table, spread, tmp_path, line_break
):
    df = table(
        "text string, n int", (f"a{line_break}b", 1), ("c\r\nd\re\nf", 2), (None, 3)
    ).coalesce(1)
    write_csv(df, f"{tmp_path}/out", header=False)
    assert_rows_equal(
        scan_csv_headerless(spread, f"{tmp_path}/out", dict(df.dtypes), position="n"),
        df.collect(),
    )
    (tmp_path / "one%20in put").write_text(
        f'"a{line_break}b",1\r\n"c\r\nd\re\nf",2\r\n,3', newline=""
    )
    numbered_df = scan_csv_headerless(
        spread, f"{tmp_path}/one*", {"at": "bigint", **dict(df.dtypes)}, position="at"
    )
    assert_rows_equal(numbered_df, [(n, text, n) for text, n in df.collect()])


def test_spreadsheet_export_uses_bom_and_crlf(table, tmp_path):
    write_csv(
        table("a int, b string", (1, "x\r\ny\nz")).coalesce(1),
        f"{tmp_path}/out",
        sep=";",
        spreadsheet=True,
    )
    assert [path.read_bytes() for path in tmp_path.glob("out/*.csv")] == [
        b'\xef\xbb\xbfa;b\r\n1;"x\r\ny\r\nz"\r\n'
    ]


def test_scan_csv_matches_columns_by_name_and_numbers_rows_in_file_order(
    spread, tmp_path
):
    (tmp_path / "b.csv").write_text(
        "Zip,extra,N\n" + "".join(f"0{n},x,{n}\n" for n in range(3, 40))
    )
    (tmp_path / "a.csv").write_text("Zip,extra,N\n01,x,1\n02,x,2\n")
    df = scan_csv(
        spread, str(tmp_path), {"n": "int", "zip": "string"}, position="line_no"
    )
    assert df.columns == ["line_no", "zip", "extra", "n"]
    assert_rows_equal(df, [(n, f"0{n}", "x", n) for n in range(1, 40)])
    assert dict(scan_csv(spread, str(tmp_path)).dtypes) == {
        "Zip": "int",
        "extra": "string",
        "N": "int",
    }


def test_scan_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("q0,q1\n1,2\n")
    (tmp_path / "b.csv").write_text("q1,q0\n2,1\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        scan_csv(spark, str(tmp_path), {"q0": "int", "q1": "int"}).collect()


def test_indicator_export_allows_duplicate_headers_and_missing_years(spark, tmp_path):
    header = "CountryCode,Country,SeriesCode,MDG,Series,1990,Footnotes,1991,Footnotes"
    (tmp_path / "indicator_panel.csv").write_text(
        f"{header}\n4,Belmarra,749,Y,CO2,1,,3,x\n"
    )
    cleaned_df = JOBS["indicator_panel_clean"](spark, str(tmp_path)).filter(
        "year < 1993"
    )
    assert_rows_equal(
        cleaned_df.select("year", "value", "imputed"),
        [(1990, 1.0, False), (1991, 3.0, False), (1992, 2.0, True)],
    )


def test_scan_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\nmany\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        scan_csv(spark, str(tmp_path), {"n": "int"}).collect()


def test_headerless_applications_preserve_labels_with_mixed_line_endings(
    spark, tmp_path
):
    # Synthetic applications.
    lines = [
        "x1,47.25,3.5,m2,k7,e4,n9,8.75,f,t,06,t,c3,04711,1200,+",
        "?,?,?,m1,k2,e8,n5,0.5,t,f,?,f,c1,?,64,-",
    ]
    input_dir = tmp_path / "card_applications.csv"
    input_dir.mkdir()
    for name, line_ending in (("a", "\n"), ("b", "\r\n")):
        (input_dir / name).write_text(line_ending.join([*lines, ""]), newline="")
    columns = [
        "line_no",
        "gender",
        "debt",
        "credit_score",
        "zip_code",
        "approval_status",
    ]
    expected_per_file = [("x1", 3.5, 6, "04711", "+"), (None, None, None, None, "-")]
    expected = [
        (line_no, *row) for line_no, row in enumerate(2 * expected_per_file, start=1)
    ]
    assert_rows_equal(
        APPLICATIONS.read(spark, str(tmp_path)).select(*columns), expected
    )

    (input_dir / "c").write_text(f"5,{lines[0]}")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        APPLICATIONS.read(spark, str(tmp_path)).select("gender").collect()


def test_quoted_line_breaks_are_preserved_in_lf_and_crlf_files(spark, tmp_path):
    records = [
        b"first,n,last",
        b'"a\r\nb",1,"c\r\n"',
        b'"\n",2,"d\r"',
        b"e,3, f ",
        b'"g""\r",4,',
        b',5,""',
    ]
    (tmp_path / "crlf.csv").write_bytes(b"\r\n".join([*records, b""]))
    (tmp_path / "lf.csv").write_bytes(b"\n".join(records))
    df = scan_csv(spark, str(tmp_path), {"n": "int"})
    expected = [
        ("a\r\nb", 1, "c\r\n"),
        ("\n", 2, "d\r"),
        ("e", 3, " f "),
        ('g"\r', 4, None),
        (None, 5, None),
    ]
    assert_rows_equal(df, 2 * expected)


def test_large_file_is_split_across_partitions_and_numbered_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    lines = "".join(f'2018-01-01,"o,{n}",{n},p,s,1.00,2.00\r\n' for n in range(1, 5001))
    header = ",".join(name for name in ORDER_ITEMS.schema if name != "line_no")
    (tmp_path / "shop_order_items.csv").write_text(f"{header}\r\n{lines}", newline="")
    assert (
        scan_csv(session, str(tmp_path), ORDER_ITEMS.schema)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    assert (
        ORDER_ITEMS.read(session, str(tmp_path))
        .filter("line_no = order_item_id")
        .count()
        == 5000
    )


@pytest.mark.parametrize("record", ['"a\nb",x,y', 'x,y,"a\nb"'])
def test_scan_csv_without_multiline_fails_on_quoted_line_break(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"one,two,three\n{record}\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        scan_csv(spark, str(tmp_path), {}, multiline=False).select("one").collect()


def test_recruits_are_scored_from_spreadsheet_exports(spark, tmp_path):
    # Synthetic answers.
    header = "ID;Section 5 of 6 [I am calm.];Section 5 of 6 [I am kind.];;"
    answers = f"{header}\r\n7;(4, 5);(2, 3);;\r\n7;(4, 1);(2, 1);;\r\n"
    departments = "ID;Department\r\n7;Web dev\r\n8;Studio\r\n"
    (tmp_path / "recruit_answers.csv").write_text(
        answers, encoding="utf-8-sig", newline=""
    )
    (tmp_path / "staff_records.csv").write_text(
        departments, encoding="utf-8-sig", newline=""
    )
    scored_df = JOBS["recruit_scoring"](spark, str(tmp_path), output=f"{tmp_path}/out")
    assert_rows_equal(
        scored_df,
        [
            (7, "Web Dev", 0, 3, 0, 5, 0, "high_risk"),
            (8, "Studio", *[None] * 5, "low_risk"),
        ],
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/high_risk"), [(7, "Web Dev")])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/on_one_side_only"), [(8, False, True)]
    )


@pytest.mark.parametrize(
    ("source", "job"),
    [
        (APPLICATIONS, "application_feature_vectors"),
        (STAFF, "salary_regression_report"),
        (INTERVIEWS, "survey_clean_load"),
        (PANEL, "indicator_panel_clean"),
    ],
    ids=["applications", "staff", "interviews", "panel"],
)
def test_jobs_return_same_results_from_csv_input(
    spark, ordinary, tmp_path, source, job
):
    write_csv(source.read(spark, ordinary), f"{tmp_path}/{source.name}.csv")
    assert_rows_equal(
        JOBS[job](spark, str(tmp_path)), JOBS[job](spark, ordinary).collect()
    )


def test_scan_boundaries_reads_polygons_and_multipolygons_and_filters_by_name(
    spark, tmp_path
):
    ring = [[0, 0], [1.5, 0, 99], [0, 1], [0, 0]]
    geometries = {
        "one": ("Polygon", [ring]),
        "many": ("MultiPolygon", [[ring, ring], [ring]]),
        "dot": ("Point", [0, 0]),
    }
    features = [
        {
            "properties": {"name": name, "size": 1},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
        for name, (geometry_type, coordinates) in geometries.items()
    ]
    path = tmp_path / "outlines.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    assert_rows_equal(
        scan_boundaries(spark, str(path)).groupBy("name").count(),
        [("one", 1), ("many", 3)],
    )
    assert scan_boundaries(spark, str(path), "one").first().ring == [
        (0, 0),
        (1.5, 0),
        (0, 1),
        (0, 0),
    ]


def test_date_spine_is_inclusive_and_rejects_reversed_range(spark):
    assert build_date_spine(spark, date(2016, 1, 1), date(2019, 12, 31)).count() == 1461
    with pytest.raises(ValueError, match="after its end"):
        build_date_spine(spark, date(2016, 1, 2), date(2016, 1, 1))


def test_skewed_partition_is_written_as_multiple_sorted_files(spread, tmp_path):
    df = spread.range(400).select(
        (col("id") * 7 % 400).alias("n"), (col("id") < 40).cast("int").alias("year")
    )
    assert write_clustered(df, f"{tmp_path}/out", "year", "n").count() == 400
    file_values = sorted(
        pq.ParquetFile(path).read()["n"].to_pylist()
        for path in tmp_path.glob("out/year=0/*.parquet")
    )
    assert len(file_values) > 1
    assert sum(file_values, []) == sorted(sum(file_values, []))


def test_publish_fails_if_path_exists(table, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        publish(table("x int", 1), str(tmp_path))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")
    yarn_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(yarn_session)


@pytest.fixture(params=["parquet", "database"])
def notes(request, spread, tmp_path):
    if request.param == "database":
        with configured_database(spread) as database:
            yield database.table(NOTES)
    else:
        yield ParquetTable(spread, str(tmp_path), NOTES)


def test_table_commits_are_atomic(notes, table, spread):
    schema = "id bigint, title string, body string"
    notes.create()
    assert notes.highest("id") is None
    notes.append(table(schema, (1, "a", "x" * 40_000), (2, "b", None)))
    notes.upsert(table(schema, (2, "a ", "\U0001f600"), (3, None, "")))
    expected = [(1, "a", "x" * 40_000), (2, "a ", "\U0001f600"), (3, None, "")]
    assert_rows_equal(notes.read(), expected)

    failing_df = spread.range(10, 50).selectExpr(
        "id", "id title", "if(id = 49, raise_error('made-up stop'), '') body"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up stop"):
        notes.append(failing_df)
    notes.create()
    assert_rows_equal(notes.read(), expected)
    assert notes.highest("id") == 3
    assert_rows_equal(scan_table(notes, "title", col("id") == 1), [("a",)])

    notes.drop()
    notes.create()
    assert notes.read().isEmpty()


def test_database_upsert_rolls_back_on_constraint_violation(table, spread):
    schema = "id bigint, title string, body string"
    with configured_database(spread) as database:
        notes = database.table(NOTES)
        notes.create()
        notes.append(table(schema, (1, "a", "old")))
        with pytest.raises(Py4JJavaError, match="duplicate"):
            notes.upsert(table(schema, (1, "a", "new"), (2, "a", "clash")))
        assert_rows_equal(notes.read(), [(1, "a", "old")])
        assert database.numbers(
            "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        ) == [1]


def test_reader_sees_later_commits_and_batch_writes_are_idempotent(
    spread, table, tmp_path
):
    reader = ParquetTable(spread, str(tmp_path), NOTES)
    assert reader.read().isEmpty()
    for batch_id in (1, 1, 2, 3, 4, 5, 5):
        batch_df = table("id bigint, title string, body string", (batch_id, None, None))
        ParquetTable(spread, str(tmp_path), NOTES, batch=str(batch_id)).append(batch_df)
    assert_rows_equal(
        reader.read().select("id"), [(batch_id,) for batch_id in range(1, 6)]
    )


def test_mixed_appends_and_upserts_are_compacted_and_read_back(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "SHORTEST_RUN", 3)
    notes = ParquetTable(
        spark, str(tmp_path), replace(NOTES, partitions={"sign": "int(sign(id))"})
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(1, 31):
        updated_keys = rng.sample(
            sorted(expected), min(len(expected), rng.choice([0, 3]))
        )
        titles_by_id = {
            key: str(batch_id)
            for key in (*updated_keys, batch_id * rng.choice([-1, 1]))
        }
        write = notes.upsert if updated_keys else notes.append
        write(
            table(
                "id bigint, title string, body string",
                *[(*row, None) for row in titles_by_id.items()],
            )
        )
        expected |= titles_by_id
        assert_rows_equal(notes.read().select("id", "title"), list(expected.items()))
        assert len(notes.last_commit().folders) <= 6
    assert_rows_equal(
        scan_table(notes, "id", col("sign") == 1),
        [(key,) for key in expected if key > 0],
    )


def test_upserts_too_large_to_broadcast_have_bounded_write_amplification(
    spread, tmp_path
):
    def build_batch(start, end):
        return spread.range(start, end, numPartitions=1).selectExpr(
            "id", f"md5(id || ' {end}') title", "'' body"
        )

    notes = ParquetTable(spread, str(tmp_path), NOTES)
    notes.append(build_batch(0, 200_000))
    (base_folder,) = notes.last_commit().folders
    for start in range(0, 20_000, 1000):
        notes.upsert(build_batch(start, start + 1000))
    assert notes.last_commit().folders[0] == base_folder
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 1.3 * base_folder.size
    )
    assert notes.read().count() == 200_000
