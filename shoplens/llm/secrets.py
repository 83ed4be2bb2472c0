"""Secret scans: fixed credential formats, plus strings too random to have been written by people.

Formats are found by pattern. Every other long run of token characters is put to a
battery of tests for its inferred encoding (hexadecimal, base 32, base 64): chi-squared
uniformity of its alphabet, number of runs above and below the middle of the alphabet,
and lag-one serial correlation. A run is reported when none of the three rejects
randomness and it is far likelier as random symbols of its encoding than as written
words, names and numbers, with false discoveries controlled among all runs of the text.

What stands beside a known format in one unbroken run is tested by itself. Random strings
under 20 characters are not looked for: too few symbols to tell them from names.

Null and empty texts have no spans. Offsets count code points; ends are exclusive. Repeated
rows are judged alike. The work on a text grows with its length, not with its matches' square.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Format:
    """Matches of ``pattern`` are taken left to right without overlap; those whose
    ``group`` is shorter than ``least`` characters are then dropped. ``hint`` is a cheaper
    pattern without which no match is long enough."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


FORMATS = (
    Format(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"""[dDtTnNyY]["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Format("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
RANDOM = "random"
RUN = r"[A-Za-z0-9+/_-]{20,}+"
COVER = "\ufdd0"  # written over secrets; Unicode keeps it free for such use, so texts have none

# How written words, names, paths and numbers go on: the chance of each kind of character
# after each other kind, and of each single character within its kind.
KINDS = {"lower": "[a-z]", "upper": "[A-Z]", "digit": "[0-9]", "mark": "[+/_-]"}
NEXT = {
    "lower": (0.93, 0.02, 0.01, 0.04),
    "upper": (0.35, 0.60, 0.02, 0.03),
    "digit": (0.04, 0.04, 0.85, 0.07),
    "mark": (0.60, 0.15, 0.20, 0.05),
}
SINGLE = {"[aeinorstAEINORST]": 0.078, "[cdghlmpuCDGHLMPU]": 0.034, "[bfjkqvwxyzBFJKQVWXYZ]": 0.0105, "[0-9]": 0.1, "[+/_-]": 0.25}
REJECTS_RANDOM = 3.0  # standard deviations at which one test of the battery rejects
FALSE_DISCOVERIES = 0.01


def _matches(text: Column, pattern: str, group: int, hint: str) -> Column:
    """Arrays of all matches, their ``group``, and the texts between them; null without a match."""
    found = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    return F.when(text.rlike(hint), found)


def _running_totals(sizes: Column) -> Column:
    """Sums up to each element. Every pass adds the total of twice as many elements before."""
    add = lambda done, reach: F.transform(done, lambda x, i: x + F.when(i >= reach, F.get(done, i - reach)).otherwise(0))
    passes = F.ceil(F.log2(F.greatest(F.size(sizes), F.lit(1)))).cast("int")
    reaches = F.transform(F.sequence(F.lit(0), passes), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reaches, sizes, add)


def _spans(found: Column, kind: str, order: int, least: int) -> Column:
    """Structs (start, order, end, kind, part) of the matches whose part is long enough."""
    steps = F.zip_with(found["between"], found["match"], lambda a, b: F.length(a) + F.length(b))
    ends = _running_totals(F.slice(steps, 1, F.size(found["match"])))
    spans = F.zip_with(
        F.zip_with(ends, found["match"], lambda e, m: F.struct(e.alias("end"), F.length(m).alias("size"))),
        found["part"],
        lambda s, part: F.struct(
            (s["end"] - s["size"]).alias("start"),
            F.lit(order).alias("order"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            part.alias("part"),
        ),
    )
    return F.filter(spans, lambda s: F.length(s["part"]) >= least)


def _covered(text: Column, found: Column, secret: Column) -> Column:
    """The text with those matches covered, character by character, whose element of ``secret`` is true."""
    matches = F.zip_with(found["match"], secret, lambda m, yes: F.when(yes, F.repeat(F.lit(COVER), F.length(m))).otherwise(m))
    pieces = F.zip_with(found["between"], matches, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(found.isNotNull(), F.array_join(pieces, "")).otherwise(text)


def _written_chance(part: Column) -> Column:
    """Logarithm of the probability of ``part`` among written words, names and numbers."""
    rates = {f"{KINDS[a]}(?={b})": p for a, row in NEXT.items() for b, p in zip(KINDS.values(), row)} | SINGLE
    terms = [F.regexp_count(part, F.lit(pattern)) * math.log(p) for pattern, p in rates.items()]
    return reduce(Column.__add__, terms)


def _battery(part: Column) -> Column:
    """(random, evidence): whether no test rejects randomness, and the logarithm of how many
    times likelier the run is as random symbols of its encoding than as written text."""
    size = F.when(part.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), 16).when(part.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    size = size.cast("double")
    mixed = part.rlike("[0-9]") & part.rlike("[A-Za-z]") | part.rlike("[a-z]") & part.rlike("[A-Z]")
    n = F.length(part).cast("double")
    chars = F.filter(F.split(part, "", -1), lambda c: c != "")
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(part, c, F.lit(""))), F.lit(2.0))
    )
    chi = size / n * squares - n
    uneven = (chi - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
    # Places in the alphabet 0-9, A-Z, a-z, others; hexadecimal letters follow the digits.
    place = lambda c: F.when(c <= "9", F.ascii(c) - 48).when(size == 16, F.ascii(F.lower(c)) - 87).when(c <= "Z", F.ascii(c) - 55).otherwise(F.ascii(c) - 61).cast("double")
    places = F.transform(chars, place)
    mean = F.aggregate(places, F.lit(0.0), lambda a, x: a + x) / n
    nexts = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    spread = F.aggregate(places, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    serial = F.aggregate(nexts, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean)) / F.greatest(spread, F.lit(1e-9))
    serial = (serial + 1 / n) * F.sqrt(n)
    high = F.aggregate(places, F.lit(0.0), lambda a, x: a + F.when(x > mean, 1.0).otherwise(0.0))
    turns = F.aggregate(nexts, F.lit(1.0), lambda a, p: a + F.when((p["a"] > mean) != (p["b"] > mean), 1.0).otherwise(0.0))
    both = 2 * high * (n - high)
    runs = (turns - both / n - 1) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    random = mixed & (F.abs(uneven) < REJECTS_RANDOM) & (F.abs(serial) < REJECTS_RANDOM) & (F.abs(runs) < REJECTS_RANDOM)
    return F.struct(random.alias("random"), (-n * F.log(size) - _written_chance(part)).alias("evidence"))


def _chance(test: Column) -> Column:
    """Written text is e**x times likelier as random symbols with a chance of at most e**-x."""
    return F.exp(-F.greatest(test["evidence"], F.lit(0.0)))


def _highest_chance(tests: Column) -> Column:
    """Benjamini-Hochberg over the runs of one text: up to this chance, runs are reported."""
    ranked = F.sort_array(F.transform(tests, _chance))
    return F.array_max(F.transform(ranked, lambda p, i: F.when(p <= (i + 1) * FALSE_DISCOVERIES / F.size(tests), p).otherwise(-1.0)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _scan(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Columns ``_row`` (a struct of ``keep``), ``_text``, ``_f0`` and so on (matches of each
    format), ``_rest`` (the text with those covered), ``_runs`` and ``_random``: the other long
    runs of token characters and, one by one, whether each is a secret."""
    rows = docs.select(F.struct(*keep).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select("*", *[_matches(F.col("_text"), f.pattern, f.group, f.hint).alias(f"_f{i}") for i, f in enumerate(FORMATS)])
    rows = rows.withColumn("_rest", F.col("_text"))
    changed = F.lit(False)
    for i, f in enumerate(FORMATS):
        # Formats overlap, so each is looked for again where an earlier one covered something.
        again = _matches(F.col("_rest"), f.pattern, f.group, f.hint)
        rows = rows.withColumn("_left", F.when(changed, again).otherwise(F.col(f"_f{i}")))
        long_enough = F.transform("_left.part", lambda p: F.length(p) >= f.least)
        rows = rows.withColumn("_rest", _covered(F.col("_rest"), F.col("_left"), long_enough))
        changed = changed | F.col(f"_f{i}").isNotNull()
    rows = rows.drop("_left").withColumn("_runs", _matches(F.col("_rest"), RUN, 0, RUN))
    rows = rows.withColumn("_tests", F.transform("_runs.match", _battery))
    rows = rows.withColumn("_limit", _highest_chance(F.col("_tests")))
    return rows.withColumn("_random", F.transform("_tests", lambda t: t["random"] & (_chance(t) <= F.col("_limit"))))


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``base`` (spans of the known formats) and ``spans`` (those and the
    random runs beside them), both arrays ordered by start."""
    rows = _scan(docs, text, keep)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,part:string>>")
    found = [F.coalesce(_spans(F.col(f"_f{i}"), f.kind, i, f.least), none) for i, f in enumerate(FORMATS)]
    runs = _spans(F.col("_runs"), RANDOM, len(FORMATS), 1)
    chosen = F.filter(F.zip_with(runs, "_random", lambda s, yes: F.when(yes, s)), lambda s: s.isNotNull())
    rows = rows.select("_row", F.sort_array(F.concat(*found)).alias("_base"), F.coalesce(chosen, none).alias("_added"))
    return rows.select("_row.*", F.col("_base").alias("base"), F.sort_array(F.concat("_base", "_added")).alias("spans"))


def span_report(found: DataFrame) -> DataFrame:
    """Per text: spans of each format, a digest of the format spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(f.kind).alias(f"n_{f.kind}") for f in FORMATS],
        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, columns unchanged, with every found span replaced by ``mark``.

    Spans that touch or overlap become one mark. Texts without secrets stay as they are.
    """
    boxed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("_body"))
    rows = _scan(boxed, "_body", keep=("_doc", "_body"))
    covered = _covered(F.col("_rest"), F.col("_runs"), F.col("_random"))
    rows = rows.select("_row.*", covered.alias("_covered"))
    hidden = F.regexp_replace("_covered", COVER + "+", mark.replace("\\", r"\\").replace("$", r"\$"))
    clean = F.when(F.contains("_covered", F.lit(COVER)), hidden).otherwise(F.col("_body"))
    return rows.select(*[clean.alias(c) if c == text else F.col("_doc")[c].alias(c) for c in docs.columns])
