"""Select, rename and cast columns. Unlike Spark's own methods, these raise on unknown or duplicate names."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallystar.functions.names import Names, as_list, column, columns


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing from the DataFrame."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"no such columns: {missing}; there are {df.columns}")


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns with one of the given data types, such as ``"string"``."""
    return [name for name, data_type in df.dtypes if data_type in types]


def select_columns(
    df: DataFrame, names: Names = (), first_n: int = 0, pattern: str | None = None
) -> DataFrame:
    """Select the first ``first_n`` columns, then ``names``, then those whose name fully matches ``pattern``."""
    require_columns(df, as_list(names))
    matching = [
        name
        for name in df.columns
        if pattern is not None and re.fullmatch(pattern, name)
    ]
    return df.select(
        *columns(
            list(dict.fromkeys([*df.columns[:first_n], *as_list(names), *matching]))
        )
    )


def drop_columns(df: DataFrame, names: Names) -> DataFrame:
    """Drop the given columns, raising if any does not exist."""
    require_columns(df, as_list(names))
    return df.drop(*as_list(names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    require_columns(df, mapping)
    new_names = [mapping.get(name, name) for name in df.columns]
    # Spark resolves column names case-insensitively, so "Age" and "age" also collide.
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in new_names).items()
        if count > 1
    ]:
        raise ValueError(f"column names collide: {duplicates}")
    return df.toDF(*new_names)


def clean_headers(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Remove literal substrings from every column name."""
    pattern = re.compile("|".join(map(re.escape, substrings)))
    return rename_columns(df, {name: pattern.sub("", name) for name in df.columns})


def cast_columns(
    df: DataFrame, types: Mapping[str, str], *, lenient: bool = False
) -> DataFrame:
    """Cast columns, rounding decimals half up. An invalid cast fails, or gives null if ``lenient`` is set."""
    require_columns(df, types)
    return df.withColumns(
        {
            name: column(name).try_cast(dtype) if lenient else column(name).cast(dtype)
            for name, dtype in types.items()
        }
    )
