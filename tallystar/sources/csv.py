"""Read and write CSV files whose quoted fields may contain delimiters, doubled quotes and line breaks.

Each file may use LF or CRLF line endings, and line breaks inside quotes are preserved. Spark can split a file across
tasks only if it has no multiline records. By default, a parallel scan of all lines first finds the files that do, and
only those are read in multiline mode. Pass ``multiline=False`` to skip that scan when there are none; a record that
is split by a line break then fails the read.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    octet_length,
    replace,
    row_number,
    when,
)

from tallystar.functions.names import columns, alias_expressions
from tallystar.functions.text import replace_text
from tallystar.operators.columns import columns_of_type, require_columns
from tallystar.operators.reshape import union_all
from tallystar.operators.sequence import add_row_numbers
from tallystar.sources.literals import Schema, to_ddl

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FILE_PATH_COLUMN = "_metadata.file_path"
_ROW_POSITION_EXPR = f"struct({_FILE_PATH_COLUMN} AS file, _metadata.file_block_start AS split, monotonically_increasing_id() AS row)"

# Paths of files with multiline records, grouped by record terminator.
FilesByLineEnding = Mapping[str, list[str]]


def _find_unsplittable_files(spark: SparkSession, path: str) -> FilesByLineEnding:
    """Find the files with multiline records and group them by record terminator.

    Spark's auto-detection would mistake a quoted line break for the terminator and rewrite matching line breaks.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    line_cols = alias_expressions(
        place=expr(_ROW_POSITION_EXPR),
        unpaired=quote_count % 2 == 1,
        crlf=col("value").endswith("\r"),
    )
    lines_df = (
        spark.read.text(path, lineSep="\n").select(*line_cols).select("*", "place.*")
    )
    first_split_row = when(col("split") == 0, col("row"))
    first_line_aggs = alias_expressions(
        opens_quote=min_by("unpaired", first_split_row),
        crlf=min_by("crlf", first_split_row),
    )
    multiline_files = (
        lines_df.groupBy("file")
        .agg(*first_line_aggs, F.max("unpaired").alias("torn"))
        .filter("torn")
        .collect()
    )
    ends_in_crlf = {row.file: row.crlf for row in multiline_files}
    # If a file's first line has an unclosed quote, its first record ends on the next line with an odd quote count.
    if open_quote_files := [row.file for row in multiline_files if row.opens_quote]:
        rank = row_number().over(Window.partitionBy("file").orderBy("place"))
        ranked_df = lines_df.filter(
            col("unpaired") & col("file").isin(open_quote_files)
        ).withColumn("rank", rank)
        ends_in_crlf.update(
            ranked_df.filter(col("rank") == 2).select("file", "crlf").collect()
        )
    files = defaultdict(list)
    for file, is_crlf in ends_in_crlf.items():
        files["\r\n" if is_crlf else "\n"].append(file)
    return files


def _build_reader(
    spark: SparkSession, line_end: str | None, missing: str = "", **options: object
) -> DataFrameReader:
    """Build a reader that treats empty strings and the ``missing`` marker as null and fails on schema mismatches."""
    # With column pruning, Spark would not detect records with the wrong number of fields.
    reader = spark.read.options(
        escape='"',
        mode="FAILFAST",
        columnPruning=False,
        nullValue=missing,
        emptyValue=missing,
    )
    return reader.options(
        **options | ({"multiLine": True, "lineSep": line_end} if line_end else {})
    )


def _read(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline_files: FilesByLineEnding,
    position: str | None,
    **options: object,
) -> DataFrame:
    """Read the files, using multiline mode only for ``multiline_files``.

    If ``position`` is given, adds a 1-based row number column ordered by file name and position in the file.
    """
    in_files = col(_FILE_PATH_COLUMN).isin
    file_filters = {None: ~in_files(sum(multiline_files.values(), []))} | {
        line_end: in_files(files) for line_end, files in multiline_files.items()
    }
    dfs = [
        _build_reader(spark, line_end, **options)
        .csv(path, schema=to_ddl(schema))
        .filter(condition)
        for line_end, condition in file_filters.items()
    ]
    if position is None:
        return union_all(dfs)
    positioned_df = union_all(
        df.selectExpr("*", f"{_ROW_POSITION_EXPR} AS _read") for df in dfs
    )
    return add_row_numbers(positioned_df, "_read", position).select(
        *columns([position, *dfs[0].columns])
    )


def _has_generated_column_names(
    headerless_reader: DataFrameReader, path: str, names: list[str]
) -> bool:
    """Return whether Spark renamed blank or duplicate headers, which it does by appending the column index."""
    has_index_suffix = any(
        name.endswith(str(index)) for index, name in enumerate(names)
    )
    return has_index_suffix and list(headerless_reader.csv(path).first()) != names


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    sep: str = ",",
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header and an optional byte-order mark.

    Schema columns are matched case-insensitively by name or through ``aliases``, in any order. Other columns
    are read as strings. Without a schema the types are inferred, which takes an extra pass and drops leading
    zeros. ``position`` names a column for each row's number across the files.
    """
    multiline_files = _find_unsplittable_files(spark, path) if multiline else {}
    make_reader = partial(
        _build_reader, spark, None, sep=sep, multiLine=bool(multiline_files)
    )
    types = dict(
        make_reader().csv(path, header=True, inferSchema=schema is None).dtypes
    )
    declared_names = {name: name for name in schema or {}} | dict(aliases or {})
    name_lookup = {header.lower(): name for header, name in declared_names.items()}
    column_mapping = {
        header: name_lookup.get(header.lower(), header) for header in types
    }
    if schema is not None:
        types = {
            header: schema.get(name, "string")
            for header, name in column_mapping.items()
        }
    # Disabling enforceSchema makes Spark validate each file's header against the schema.
    options = {
        "sep": sep,
        "header": True,
        "enforceSchema": _has_generated_column_names(
            make_reader(), path, list(column_mapping)
        ),
    }
    df = _read(
        spark,
        path,
        types,
        multiline_files,
        None if position in column_mapping.values() else position,
        **options,
    )
    return df.toDF(*[column_mapping.get(header, header) for header in df.columns])


def scan_csv_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    key: str,
    schema: Schema,
    *,
    key_header: str,
    position: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a spreadsheet export with a required ``key`` column, accepting ``key_header`` as its alias."""
    df = scan_csv(
        spark,
        path,
        schema,
        sep=sep,
        aliases={key_header: key},
        position=position,
        multiline=multiline,
    )
    require_columns(df, [key])
    return df


def scan_csv_headerless(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    missing: str = "",
    position: str | None = None,
    numbered: bool | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files without a header, applying the schema by column position.

    ``numbered`` indicates whether the files contain the ``position`` column; if not, row numbers are generated.
    By default it is inferred from the column count, which must be the same in all files or the read fails.
    """
    multiline_files = _find_unsplittable_files(spark, path) if multiline else {}
    if position is not None and numbered is None:
        numbered = _width(spark, path, multiline_files) == len(schema)
    file_schema = {
        name: data_type
        for name, data_type in schema.items()
        if numbered or name != position
    }
    return _read(
        spark,
        path,
        file_schema,
        multiline_files,
        None if numbered else position,
        missing=missing,
    )


def _width(spark: SparkSession, path: str, multiline_files: FilesByLineEnding) -> int:
    for line_end, (file, *_) in multiline_files.items():
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        return len(_build_reader(spark, line_end).csv(escaped_path).columns)
    return len(_build_reader(spark, None).csv(path).columns)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    header: bool = True,
    spreadsheet: bool = False,
) -> None:
    """Write CSV files to a new directory. All values except empty strings round-trip exactly.

    ``spreadsheet`` prefixes each header with a byte-order mark and uses CRLF line endings, including inside values.
    """
    if spreadsheet:
        # The writer inserts a CR before every LF, even if one is already there.
        df = df.withColumns(
            {
                name: replace_text(name, "\r\n", "\n")
                for name in columns_of_type(df, "string")
            }
        )
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        sep=sep,
        header=header,
        escape='"',
        lineSep="\r\n" if spreadsheet else "\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
