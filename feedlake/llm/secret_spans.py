"""Secrets in text: known patterns, and strings of high entropy.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings.  Beyond those, a window slides over each long candidate string.  Its
Shannon entropy follows from the counts of the characters in it, of which a
step changes only two: that of the character that leaves and that of the one
that enters.  Each character class has its own window and threshold, and an
allow-list holds back strings that only look random.  Everything is built
from Spark's own functions.  Positions count characters, and ends are exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Candidates that are no secrets: UUIDs, dates and times, repeated examples, and paths or names made of plain words.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}[0-9T_-]*$",
    r"(?i)example|sample|placeholder|x{8,}",
    r"^([A-Za-z]*[/_=-])*[A-Za-z]*$",
)


class CharacterClass(NamedTuple):
    """Strings that ``pattern`` matches whole are random from ``bits`` of entropy in ``window`` characters on."""

    name: str
    pattern: str
    window: int
    bits: float


#: The first class that fits a candidate counts.
CLASSES = (
    CharacterClass("entropy_digits", r"^[0-9_=-]+$", 20, 3.2),
    CharacterClass("entropy_hex", r"^[0-9a-fA-F_=-]+$", 20, 3.0),
    CharacterClass("entropy_letters", r"^[A-Za-z0-9]+$", 20, 3.7),
    CharacterClass("entropy_base64", r"^.+$", 20, 3.8),
)
KINDS = ("assign", "access", "hex", *(c.name for c in CLASSES))
SPANS = "array<struct<start: int, order: int, end: int>>"


def _matches(text: Column, pattern: str) -> Column:
    """start, end and text of all non-overlapping matches, from the lengths of the pieces between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    step = lambda state, x: F.when(
        x["hit"].isNotNull(),
        F.struct(
            (state["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.concat(
                state["out"],
                F.array(F.struct((state["at"] + F.length(x["gap"])).alias("start"), (state["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"), x["hit"].alias("hit"))),
            ).alias("out"),
        ),
    ).otherwise(state)
    none = F.lit(None).cast("array<struct<start: int, end: int, hit: string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast("array<struct<start: int, end: int, hit: string>>")).alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["out"]).otherwise(F.array().cast("array<struct<start: int, end: int, hit: string>>"))


def _count_term(count: Column) -> Column:
    """count * log2(count), 0 for no character."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _random_part(hit: Column, kind: CharacterClass) -> Column:
    """Start and end, within ``hit``, of the stretch from the first to the last window of high entropy; NULL if none."""
    w = kind.window
    most = w * (F.log2(F.lit(w)) - kind.bits)  # entropy = log2(w) - sum(count * log2(count)) / w
    count = lambda window, c: F.length(window) - F.length(F.replace(window, c, F.lit("")))
    first = F.substring(hit, 1, w)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda sum_, c: sum_ + _count_term(F.when(c != "", count(first, c)).otherwise(0)))
    opening = F.struct(total.alias("sum"), F.when(total <= most, 0).alias("from"), F.when(total <= most, w).alias("to"))

    def slide(state: Column, i: Column) -> Column:
        """Move from the window at i - 1 to the one at i: one character leaves, one enters."""
        kept = F.substring(hit, i + 1, F.lit(w - 1))
        leaves, enters = F.substring(hit, i, F.lit(1)), F.substring(hit, i + w, F.lit(1))
        left, entered = count(kept, leaves), count(kept, enters)
        sum_ = state["sum"] - _count_term(left + 1) + _count_term(left) + _count_term(entered + 1) - _count_term(entered)
        high = sum_ <= most + 1e-9
        return F.struct(sum_.alias("sum"), F.when(high, F.coalesce(state["from"], i)).otherwise(state["from"]).alias("from"), F.when(high, i + w).otherwise(state["to"]).alias("to"))

    steps = F.when(F.length(hit) > w, F.sequence(F.lit(1), F.length(hit) - w)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, opening, slide)


def _entropy_spans(candidates: Column) -> Column:
    """Spans of the candidates' random parts, by the class that each belongs to."""
    allowed = lambda x: F.greatest(*[x["hit"].rlike(p) for p in ALLOWED])

    def span(x: Column) -> Column:
        result = F.lit(None).cast("struct<start: int, order: int, end: int>")
        for kind in reversed(CLASSES):
            part = F.transform(F.array(_random_part(x["hit"], kind)), lambda p: F.struct((x["start"] + p["from"]).cast("int").alias("start"), F.lit(KINDS.index(kind.name)).alias("order"), (x["start"] + p["to"]).cast("int").alias("end")))
            result = F.when(x["hit"].rlike(kind.pattern), part[0]).otherwise(result)
        return result

    return F.filter(F.transform(F.filter(candidates, lambda x: ~allowed(x)), span), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """Find the secrets in every whole ``text`` of ``docs``.

    Returns the columns ``keep`` and two arrays of (start, order, end), sorted by start:
    ``base`` for the fixed patterns and ``found`` for those and the strings
    of high entropy.  ``order`` is the kind's place in ``KINDS``.  NULL and
    empty texts have none.
    """
    spans = lambda column, order: F.transform(column, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end")))
    assigned = lambda x: F.length(F.regexp_extract(x["hit"], ASSIGN, 2)) >= 8
    text = F.col("text")
    matched = docs.select(
        *keep,
        F.filter(_matches(text, ASSIGN), assigned).alias("assign"),
        _matches(text, ACCESS).alias("access"),
        _matches(text, HEX).alias("hex"),
        _matches(text, CANDIDATE).alias("candidates"),
    )
    based = matched.select(*keep, "candidates", F.array_sort(F.concat(spans(F.col("assign"), 0), spans(F.col("access"), 1), spans(F.col("hex"), 2))).alias("base"))
    return based.select(
        *keep,
        F.coalesce("base", F.array().cast(SPANS)).alias("base"),
        F.array_sort(F.concat(F.coalesce("base", F.array().cast(SPANS)), F.coalesce(_entropy_spans(F.col("candidates")), F.array().cast(SPANS)))).alias("found"),
    )


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["order"] + 1), s["start"], s["end"])), ",")


def masked(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns and all rows stay.

    Overlapping secrets are replaced by one mask.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), "row").withColumn("text", F.col("row.text"))
    step = lambda state, s: F.struct(
        F.greatest(state["at"], s["end"]).alias("at"),
        F.when(s["start"] >= state["at"], F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mask))).otherwise(state["out"]).alias("out"),
    )
    end = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    text = F.when(F.size("found") > 0, F.concat(end["out"], F.substring(F.col("text"), end["at"] + 1, F.length("text")))).otherwise(F.col("text"))
    return found.select("row", text.alias("clean")).select(*[F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in all ``documents`` under ``root``."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    count = lambda order: F.size(F.filter("base", lambda s: s["order"] == order)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))
