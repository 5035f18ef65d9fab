"""Secrets in texts: three written forms, and any string that looks random.

The written forms are assignments to names such as ``password``, access keys that
begin with ``AKIA``, and long hexadecimal strings. Other secrets are told by two
Markov models over characters, one of random strings and one of ordinary
identifiers: a long run of key characters whose characters follow each other far
more as in the first is taken for a secret. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is too short cannot hold a longer match of its own, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{5,}"
KINDS = ("assign", "access", "hex", "random")
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, least_value: int = 0, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all ``wanted`` matches, with starts counted in code points from the pieces between the matches."""
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if least_value else 0))
    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), value.alias("value")
    )
    nothing = F.array().cast(_SPAN)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        found = part["match"].isNotNull() & (F.length(part["value"]) >= least_value)
        if wanted:
            found = found & wanted(part["match"])
        grown = F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), grown.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, begin, step, lambda s: s["spans"])).otherwise(nothing)


def _neighbours(run: Column) -> Column:
    """For each two neighbouring characters of an ASCII string, 128 times the first code plus the second.

    The string is cut into characters once, so that the cost is in proportion to its length.
    """
    codes = F.transform(F.split(run, ""), F.ascii)
    return F.zip_with(F.slice(codes, 1, F.length(run) - 1), F.slice(codes, 2, F.length(run) - 1), lambda a, b: a * 128 + b)


def _pairs(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters in the ASCII strings of ``sample``, by ``random``."""
    pair = F.explode(_neighbours(F.col("sample")))
    return samples.where(F.length("sample") > 1).select("random", pair.alias("pair")).groupBy("random", "pair").count()


def fit_randomness(docs: DataFrame, text_col: str = "text", most: int = 2000) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random string against identifier.

    Samples come from about ``most`` documents, chosen by a hash of the text, so
    the model has the same size and cost for any corpus. Strings labelled random
    are the values of the written forms and, since those are mostly hexadecimal,
    a base-64 digest of each text; strings labelled ordinary are the identifiers
    that hold no run of three digits.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    texts = texts.where(place < float(most) / max(texts.count(), 1))
    every = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    digest = F.array(F.regexp_replace(F.base64(F.unhex(F.sha2(F.col("text"), 512))), "[\\r\\n]", ""))
    randoms = texts.select(F.explode(F.concat(every(ACCESS, 0), every(HEX, 0), digest)).alias("sample"), F.lit(True).alias("random"))
    names = texts.select(F.explode(every(IDENTIFIER, 0)).alias("sample"), F.lit(False).alias("random"))
    names = names.where(~F.col("sample").rlike("[0-9]{3}|" + ACCESS))
    counts = {(r["random"], r["pair"]): r["count"] for r in _pairs(randoms.union(names)).collect()}
    rows = {True: [0] * 128, False: [0] * 128}
    for (kind, pair), n in counts.items():
        rows[kind][pair // 128] += n
    chance = lambda kind, pair: (counts.get((kind, pair), 0) + 0.5) / (rows[kind][pair // 128] + 0.5 * 64)
    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(128 * 128)]


def _random_spans(text: Column, ratios: list[float], least: float) -> Column:
    table = F.lit(ratios)

    def looks_random(run: Column) -> Column:
        total = F.aggregate(_neighbours(run), F.lit(0.0), lambda s, pair: s + F.element_at(table, pair + 1))
        return total / F.length(run) >= least

    return _spans(text, RUN, 3, wanted=looks_random)


def _with_spans(rows: DataFrame, ratios: list[float], least: float) -> DataFrame:
    """``rows`` of ``row`` and ``text`` with ``base`` and ``spans``."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(_spans(text, ASSIGN, 0, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    found = rows.select("row", "text", base.alias("base"), _random_spans(text, ratios, least).alias("more"))
    covered = lambda x: F.exists("base", lambda b: (b["start"] <= x["start"]) & (x["end"] <= b["end"]))
    added = F.filter("more", lambda x: ~covered(x))
    return found.select("row", "text", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: ``id_col``, ``base`` and ``spans``.

    Both are arrays of ``(start, kind, end)`` in code points, end exclusive, in
    order; ``kind`` counts through ``KINDS``. ``base`` has the written forms and
    ``spans`` also the runs whose mean log-likelihood ratio is at least ``least``
    and that no written form covers. Null and empty texts have none. Repeated rows
    stay repeated; other columns are not looked at.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    return _with_spans(rows, ratios, least).select(F.col("row").alias(id_col), "base", "spans")


def hide_secrets(docs: DataFrame, ratios: list[float], least: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs``, with a mark for every secret in ``text``; ``n_chars`` follows a changed text."""
    found = _with_spans(docs.select(F.struct("*").alias("row"), "text"), ratios, least)
    found = found.select("row", "spans", hidden(F.col("text"), F.col("spans")).alias("text"))
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return found.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))


def hidden(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, more).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
