"""Shaping operators: pick columns, cast leniently, convert with rejects, conform.

A field list (:class:`Field`) describes how each raw text column becomes a
typed column.  All operators are single projections or filters, so they never
shuffle and run inside one code-generated stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import convert

STRING = "string"
INT = "int"
BIGINT = "bigint"
DECIMAL = "decimal"
TRUTH = "truth"


@dataclass(frozen=True)
class Field:
    """One raw text column and the typed column it becomes.

    ``kind`` is ``string`` (trimmed text), ``int`` or ``bigint`` (integer text
    that must fit), ``decimal`` (float text rounded to ``places``) or ``truth``
    (integer text, true when non-zero).
    """

    source: str
    target: str
    kind: str
    places: int = 8

    @property
    def spark_type(self) -> T.DataType:
        return {
            STRING: T.StringType(),
            INT: T.IntegerType(),
            BIGINT: T.LongType(),
            DECIMAL: T.DoubleType(),
            TRUTH: T.BooleanType(),
        }[self.kind]


def column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Keep the columns from ``first`` to ``last`` inclusive, by position.

    Raises ``ValueError`` when either bound is missing or they are reversed.
    """
    names = df.columns
    missing = [c for c in (first, last) if c not in names]
    if missing:
        raise ValueError(f"column range bound missing from input: {', '.join(missing)}")
    i, j = names.index(first), names.index(last)
    if i > j:
        raise ValueError(f"column {first!r} comes after {last!r}")
    return df.select(*[F.col(c) for c in names[i : j + 1]])


def convert_field(field: Field, raw: Column | None = None, rounded: bool = True) -> convert.Converted:
    """The strict converter of one field: trims, parses and, unless told otherwise, rounds."""
    c = F.col(field.source) if raw is None else raw
    if field.kind == STRING:
        return convert.Converted(convert.clean_string(c), F.when(c.isNotNull(), F.lit(True)))
    if field.kind in (INT, BIGINT):
        return convert.clean_integer(c, field.kind)
    if field.kind == DECIMAL:
        return convert.clean_decimal(c, field.places) if rounded else convert.parse_double(c)
    if field.kind == TRUTH:
        return convert.integer_truth(c)
    raise ValueError(f"unknown field kind {field.kind!r}")


def _blank(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit(""))


def staged(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Convert the fields in two projections: parse, then round.

    The second step refers to the first one's columns, so every number is
    parsed once per row; Spark keeps the projections apart because the parsed
    columns are used more than once.  Output: the ``keep`` columns, ``_r<i>``
    (raw text), ``_v<i>`` (typed value, NULL when blank or failing) and
    ``_f<i>`` (the field fails).
    """
    n = range(len(fields))
    values = [convert_field(f, rounded=False).value for f in fields]
    parsed = df.select(
        *[F.col(c) for c in keep],
        *[F.col(f.source).alias(f"_r{i}") for i, f in zip(n, fields)],
        *[(F.when(F.col(f.source) != "", v) if f.kind == STRING else v).alias(f"_p{i}") for i, f, v in zip(n, fields, values)],
    )
    final = []
    for i, f in zip(n, fields):
        value = F.col(f"_p{i}")
        fails = F.lit(False) if f.kind == STRING else value.isNull() & ~_blank(F.col(f"_r{i}"))
        if f.kind == DECIMAL:
            value = convert.round_places(value, f.places)
        final += [value.cast(f.spark_type).alias(f"_v{i}"), fails.alias(f"_f{i}")]
    return parsed.select(*[F.col(c) for c in keep], *[F.col(f"_r{i}") for i in n], *final)


def _bad_fields_of_staged(fields: Sequence[Field]) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(f"_f{i}"), F.lit(f.source)) for i, f in enumerate(fields)]))


def _any_fails(fields: Sequence[Field]) -> Column:
    cond = F.lit(False)
    for i in range(len(fields)):
        cond = cond | F.col(f"_f{i}")
    return cond



def field_fails(field: Field) -> Column:
    """True when non-empty text of the field does not convert."""
    raw = F.col(field.source)
    conv = convert_field(field, rounded=False)
    return ~_blank(raw) & ~F.coalesce(conv.ok, F.lit(True))


def bad_fields(fields: Sequence[Field]) -> Column:
    """The raw names of the failing fields, in field order; empty when none fail."""
    return F.array_compact(F.array(*[F.when(field_fails(f), F.lit(f.source)) for f in fields]))


def normalize(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Convert every field of every row and list the failing fields.

    Output: the ``keep`` columns, one typed column per field and
    ``bad_fields``.  No row is dropped.
    """
    s = staged(df, fields, keep)
    return s.select(
        *[F.col(c) for c in keep],
        *[F.col(f"_v{i}").alias(f.target) for i, f in enumerate(fields)],
        _bad_fields_of_staged(fields).alias("bad_fields"),
    )


def _rows_where(df: DataFrame, keep_row: Column, columns: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` where ``keep_row`` holds, projected to ``columns``.

    Written as a generator instead of a filter: Catalyst pushes a filter
    below the conversion projections and inlines their expressions into the
    condition, converting every value twice; a generator stays where it is.
    """
    packed = F.filter(F.array(F.struct(*columns)), lambda _: keep_row)
    return df.select(F.inline(packed))


def accepted(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose fields all convert, typed, with the ``keep`` columns first."""
    s = staged(df, fields, keep)
    columns = [F.col(c) for c in keep] + [F.col(f"_v{i}").alias(f.target) for i, f in enumerate(fields)]
    return _rows_where(s, ~_any_fails(fields), columns)


def rejects(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with at least one failing field: raw values and ``bad_fields``."""
    s = staged(df, fields, keep)
    columns = (
        [F.col(c) for c in keep]
        + [F.col(f"_r{i}").alias(f.source) for i, f in enumerate(fields)]
        + [_bad_fields_of_staged(fields).alias("bad_fields")]
    )
    return _rows_where(s, _any_fails(fields), columns)



def rename_cast(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Pick, order, rename and type the fields leniently; no row is dropped.

    Text fields pass through unchanged.
    """
    return df.select(
        *[
            (F.col(f.source) if f.kind == STRING else convert_field(f, rounded=False).value.cast(f.spark_type)).alias(f.target)
            for f in fields
        ]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to a table schema by name.

    The result has the table's columns in table order, cast to the table's
    types; columns the input lacks are NULL.  An input column the table does
    not have raises ``ValueError`` naming it, rather than being dropped.
    """
    known = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns not in the table: {', '.join(unknown)}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
