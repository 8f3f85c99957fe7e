"""JSON validity and top-level member extraction for raw text.

Validity follows Python's ``json.loads``: standard JSON of any kind with
surrounding JSON white space, plus the bare tokens NaN, Infinity and
-Infinity; single quotes, trailing text and empty text are invalid, and a
repeated key keeps its last value.  Spark's JSON readers differ on exactly
these cases (``try_parse_json`` rejects NaN and accepts trailing text;
``from_json`` accepts single quotes), so the check is a vectorised pandas
UDF: Arrow batches in, one ``json.loads`` per value, Arrow batches out.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_RESULT = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("channel", T.StringType())])


def _member(text, name: str):
    if text is None:
        return None, None
    try:
        # Only text is used of the values; Python refuses to convert integers of several thousand digits.
        value = json.loads(text, parse_int=lambda digits: None)
    except (ValueError, RecursionError):
        return False, None
    if isinstance(value, dict):
        member = value.get(name)
        if isinstance(member, str):
            # An escaped half of a surrogate pair is valid JSON but no character; it becomes "?".
            return True, member.encode("utf-8", "replace").decode()
    return True, None


@F.pandas_udf(JSON_RESULT)
def _channel_udf(texts: pd.Series) -> pd.DataFrame:
    pairs = [_member(t, "channel") for t in texts]
    return pd.DataFrame(
        {
            "ok": pd.array([p[0] for p in pairs], dtype="boolean"),
            "channel": pd.array([p[1] for p in pairs], dtype="string"),
        }
    )


def json_channel(c: Column | str) -> Column:
    """Struct of ``ok`` (validity, NULL for NULL) and ``channel`` (top-level string member)."""
    return _channel_udf(F.col(c) if isinstance(c, str) else c)
