"""Cleaning steps: conditional rewrites, sentinels, missing text, required fields and aliases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.config import (
    AUTHORITY_ALIASES,
    AUTHORITY_COLUMNS,
    LSOA_SENTINEL,
    MISSING_TEXT,
    UNNUMBERED_ROAD_CLASSES,
)
from roadlens.functions.text import is_decimal_number
from roadlens.schema import string_columns


def set_where(df: DataFrame, rules: Sequence[tuple[Column, str, object]]) -> DataFrame:
    """Apply ordered conditional assignments ``(condition, column, value)``.

    Each rule sees the result of the rules before it, as a sequence of in-place updates would.
    """
    for cond, column, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        df = df.withColumn(column, F.when(cond, value_col).otherwise(F.col(column)))
    return df


def road_number_rules(df: DataFrame, unnumbered: Iterable[str] = UNNUMBERED_ROAD_CLASSES) -> DataFrame:
    """C and unclassified roads get number '0'; an absent second road ('-1') gets number '-1'
    and class 'Not Present'. Classes compare exactly; numbers stay text."""
    unnumbered = list(unnumbered)
    return set_where(
        df,
        [
            (F.col("first_road_class").isin(*unnumbered), "first_road_number", "0"),
            (F.col("second_road_class").isin(*unnumbered), "second_road_number", "0"),
            (F.col("second_road_class") == "-1", "second_road_number", "-1"),
            (F.col("second_road_class") == "-1", "second_road_class", "Not Present"),
        ],
    )


def sentinel_to_null(df: DataFrame, cols: Iterable[str], sentinels: Iterable[object] = (LSOA_SENTINEL,)) -> DataFrame:
    """Null the exact sentinel values in each column; sentinels are cast to the column's type."""
    sentinels = list(sentinels)
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        typed = [F.lit(s).cast(types[c]) for s in sentinels]
        out[c] = F.when(~F.col(c).isin(*typed), F.col(c))
    return df.withColumns(out)


def recode_containing(df: DataFrame, col: str, needle: str = MISSING_TEXT, value: str = "-1") -> DataFrame:
    """Replace values containing ``needle`` by ``value``; nulls stay null."""
    return df.withColumn(col, F.when(F.col(col).contains(needle), F.lit(value)).otherwise(F.col(col)))


def null_containing(df: DataFrame, needle: str = MISSING_TEXT, cols: Iterable[str] | None = None) -> DataFrame:
    """In every string column (or the given ones), null the values that contain ``needle``."""
    cols = list(cols) if cols is not None else string_columns(df.schema)
    return df.withColumns({c: F.call_function("if", F.col(c).contains(needle), F.lit(None), F.col(c)) for c in cols})


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows that are null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def invalid_numbers(df: DataFrame, cols: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """One row per (row, column) whose non-null text is not a decimal number: the columns in
    ``keep``, then ``column`` and ``value``. An empty result means a strict cast succeeds."""
    keep = list(keep)
    cols = list(cols)
    long = df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_cell"),
    )
    return long.select(*keep, "_cell.column", "_cell.value").where(
        F.col("value").isNotNull() & ~is_decimal_number(F.col("value"))
    )


def cast_numeric(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Cast text columns to double. Strict mode fails the job on text that is not a number
    (ANSI cast); otherwise such text becomes null."""
    out = {}
    for c in cols:
        if strict:
            out[c] = F.when(
                F.col(c).isNull() | is_decimal_number(F.col(c)), F.col(c).try_cast("double")
            ).otherwise(F.raise_error(F.concat(F.lit(f"not a number in {c}: "), F.col(c))).cast("double"))
        else:
            out[c] = F.when(is_decimal_number(F.col(c)), F.col(c).try_cast("double"))
    return df.withColumns(out)


def replace_values(df: DataFrame, cols: Iterable[str], mapping: Mapping[str, str] = AUTHORITY_ALIASES) -> DataFrame:
    """Replace whole values equal to a key of ``mapping`` by its value; other values stay."""
    cols = list(cols)
    if not mapping:
        return df
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumns({c: F.coalesce(lookup[F.col(c)], F.col(c)) for c in cols})


def replace_authority_aliases(df: DataFrame) -> DataFrame:
    """Rewrite the raw authority spellings in those of the three authority columns present."""
    return replace_values(df, [c for c in AUTHORITY_COLUMNS if c in df.columns], AUTHORITY_ALIASES)


def compare_columns(df: DataFrame, left: str, right: str, sep: str = " , ") -> DataFrame:
    """Add ``is_equal`` (nulls equal each other) and ``detail``: null when equal, else
    ``left + sep + right``, null when either side is null."""
    equal = F.col(left).eqNullSafe(F.col(right))
    return df.withColumns(
        {
            "is_equal": equal,
            "detail": F.when(~equal, F.concat(F.col(left), F.lit(sep), F.col(right))),
        }
    )


def reshape_columns(df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop columns, then rename others (``{old: new}``)."""
    out = df.drop(*list(drop))
    return out.withColumnsRenamed(dict(rename)) if rename else out


def select_categorical(df: DataFrame) -> list[tuple[str, int]]:
    """Names and 1-based positions of the columns that are neither numeric nor boolean."""
    return [
        (f.name, i + 1)
        for i, f in enumerate(df.schema.fields)
        if not isinstance(f.dataType, (T.NumericType, T.BooleanType))
    ]
