"""CSV reading binds by header name, keeps text as written and refuses missing columns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from feedlake.sources import files

SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("type", T.StringType()), T.StructField("meta", T.StringType())]
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_read_csv_binds_by_name_and_keeps_text(spark):
    # Made-up landed lines: header order differs from the schema, values carry padding,
    # quotes, non-ASCII text and an empty field.
    folder = _write('meta,extra,type,line_no\n"{""channel"": ""app""}",x, cash_out\t,1\n,y,Zahlung ü,2\n"a,b",z,,3\n')
    rows = {r.line_no: r for r in files.read_csv(spark, folder, SCHEMA).collect()}
    assert rows[1].type == " cash_out\t" and rows[1].meta == '{"channel": "app"}'
    assert rows[2].type == "Zahlung ü" and rows[2].meta is None
    assert rows[3].type is None and rows[3].meta == "a,b"


def test_read_csv_refuses_missing_declared_column(spark):
    folder = _write("line_no,type\n1,a\n")
    with pytest.raises(ValueError, match="meta"):
        files.read_csv(spark, folder, SCHEMA)


def test_read_csv_multi_line_values(spark):
    folder = _write('line_no,type,meta\n1,a,"first\nsecond"\n2,b,c\n')
    rows = {r.line_no: r for r in files.read_csv(spark, folder, SCHEMA, multi_line=True).collect()}
    assert rows[1].meta == "first\nsecond" and rows[2].meta == "c"
