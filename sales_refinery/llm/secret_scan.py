"""Find secrets in text: known forms, and other strings too random to be words.

Three patterns find credentials by their form. Besides, every long run of one character class is a
candidate: a window slides over it and keeps the Shannon entropy of its characters by incremental
counts, one character entering and one leaving at each step. A candidate with a window above its
class's limit is reported. Words of an allow-list count as gaps between runs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Form(NamedTuple):
    """Text matching ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]{16,}"),
    Form("hex", r"[0-9a-f]{24,}"),
)


class CharacterClass(NamedTuple):
    """Runs of ``characters`` that match ``mixed`` are candidates; ``limit`` is in bits for each character of a window."""

    characters: str
    limit: float
    mixed: str = "[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"


# The fewer characters a key draws from, the fewer bits twenty of them have: about 3.4 each for
# hexadecimal digits, 3.8 for letters of one case with digits, 4.0 for both cases and 4.1 for base 64.
# Candidates need a letter and a digit, which long words and numbers lack. Words reach the limits for
# letters with digits, so there a digit must stand between letters, not in a number before or after a word.
INSIDE = "[A-Za-z][0-9]+[A-Za-z]"
CLASSES = (
    CharacterClass("0-9A-Fa-f", 3.0),
    CharacterClass("0-9a-z", 3.4, INSIDE),
    CharacterClass("0-9A-Z", 3.4, INSIDE),
    CharacterClass("0-9A-Za-z", 3.6, INSIDE),
    CharacterClass("0-9A-Za-z+/_=-", 3.9),
)
WINDOW = 20
LONG_RUN = f"[0-9A-Za-z+/_=-]{{{WINDOW},}}"

# Long texts are scanned in parts of about this many characters, so the work grows with a text's length and not
# with the square of its matches. Parts end where no secret can go on: at a character that no form or class holds,
# or at a single space away from colons and equals signs.
PART_LENGTH = 1_000
PART_END = r"""[^0-9A-Za-z+/_.="':\x20-]|(?<![\x20:=])\x20(?![\x20:=])"""
PART = f"(?s).{{{PART_LENGTH},}}?(?:{PART_END})|.+"

# Digests of empty input (MD5, SHA-1, SHA-256), alphabets, sample names and the sample key of a cloud
# provider's manual are public, not secret.
ALLOWED = (
    "d41d8cd98f00b204e9800998ecf8427e",
    "da39a3ee5e6b4b0d3255bfef95601890afd80709",
    "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    "0123456789abcdef",
    "abcdefghijklmnopqrstuvwxyz",
    "example",
    "wjalrxutnfemi/k7mdeng/bpxrficyexamplekey",
)

SPAN = "struct<start:int,place:int,end:int>"


def matches(text: Column, form: Form, place: int, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``form``, in code points, end exclusive.

    The text between matches and the matches themselves are walked together to find where each one
    starts. ``keep`` is a further condition on the matched text and its span.
    """
    parts = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)).alias("core"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"))
        good = F.length(part["core"]) >= form.least
        if keep is not None:
            good = good & keep(part["match"], span)
        found = F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    walked = F.aggregate(parts, first, step, lambda state: state["found"])
    # Most texts have no match; one search spares them the walk.
    return F.when(text.rlike(form.pattern), walked).otherwise(none)


def highest_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits for each character, of any ``window`` characters of an ASCII ``run``.

    With n the count of each character, a window's entropy is log2(window) - sum(n log2 n) / window.
    A step changes two counts, so only their terms of the sum change.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    codes = F.transform(F.split(run, ""), F.ascii)
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)
    steps = F.slice(F.arrays_zip(codes.alias("enters"), leaving.alias("leaves")), 1, F.length(run))

    def step(state: Column, at: Column) -> Column:
        enters, leaves, counts = at["enters"], at["leaves"], state["counts"]
        more = F.get(counts, enters)
        total = state["total"] + F.get(terms, more + 1) - F.get(terms, more)
        # The leaving character's count includes the entering one if they are the same.
        less = F.get(counts, F.greatest(leaves, F.lit(0))) + (enters == leaves).cast("int")
        total = total - F.when(leaves < 0, 0.0).otherwise(F.get(terms, less) - F.get(terms, F.greatest(less - 1, F.lit(0))))
        counts = F.transform(counts, lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
        length = F.least(state["length"] + 1, F.lit(window))
        lowest = F.when(length == window, F.least(state["lowest"], total)).otherwise(state["lowest"])
        return F.struct(counts.alias("counts"), total.alias("total"), length.alias("length"), lowest.alias("lowest"))

    first = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("length"),
        F.lit(float("inf")).alias("lowest"),
    )
    return F.aggregate(steps, first, step, lambda state: math.log2(window) - state["lowest"] / window)


def within_any(span: Column, others: Column) -> Column:
    """Whether one of ``others`` covers ``span`` whole, ``span`` itself aside."""
    return F.exists(others, lambda o: (o != span) & (o["start"] <= span["start"]) & (span["end"] <= o["end"]))


def random_runs(text: Column, kind: CharacterClass, place: int, known: Column) -> Column:
    """Spans of the runs of one character class that look random and that no span of ``known`` covers."""

    def looks_random(run: Column, span: Column) -> Column:
        return run.rlike(kind.mixed) & ~within_any(span, known) & (highest_entropy(run) >= kind.limit)

    return matches(text, Form("entropy", f"[{kind.characters}]{{{WINDOW},}}"), place, looks_random)


def blank_words(text: Column, words: tuple[str, ...]) -> Column:
    """``text`` with as many spaces in place of each of ``words``, in any case, longest words first."""
    for word in sorted(words, key=len, reverse=True):
        text = F.regexp_replace(text, f"(?i){re.escape(word)}", " " * len(word))
    return text


def scan_parts(docs: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Columns ``row``, a struct of ``docs``, and ``parts``: each text in parts, with the ``secrets`` of each.

    Spans count from the start of their part. A null text is one empty part.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def known(text: Column) -> Column:
        return F.concat(*(matches(text, form, place) for place, form in enumerate(FORMS)))

    def random(part: Column) -> Column:
        def all_runs(text: Column) -> Column:
            return F.array_distinct(F.concat(*(random_runs(text, kind, len(FORMS), part["known"]) for kind in CLASSES)))

        # As the element of an array, the text is blanked once for all classes. Every class lies within
        # the last one; one search spares most texts the others.
        runs = F.flatten(F.transform(F.array(blank_words(part["text"], allowed)), all_runs))
        return F.when(part["text"].rlike(LONG_RUN), runs).otherwise(none)

    def secrets(part: Column) -> Column:
        widest = F.filter(part["random"], lambda run: ~within_any(run, part["random"]))
        return F.struct(part["text"].alias("text"), F.array_sort(F.concat(part["known"], widest)).alias("secrets"))

    text = F.coalesce("text", F.lit(""))
    texts = F.when(F.length(text) > PART_LENGTH, F.regexp_extract_all(text, F.lit(PART), F.lit(0))).otherwise(F.array(text))
    cut = docs.select(F.struct(*docs.columns).alias("row"), texts.alias("text"))
    found = cut.withColumn("known", F.transform("text", known))
    found = found.withColumn("random", F.transform(F.arrays_zip("text", "known"), random))
    return found.select("row", F.transform(F.arrays_zip("text", "known", "random"), secrets).alias("parts"))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: spans ``start, place, end`` of each text, sorted.

    ``place`` counts the forms in order; the last one stands for runs of high entropy, the widest of
    those within each other, listed unless a span of a known form covers them whole. A null text has none. A column ``secrets`` is replaced.
    """

    def step(state: Column, part: Column) -> Column:
        def moved(span: Column) -> Column:
            at = state["at"]
            return F.struct((span["start"] + at).alias("start"), span["place"].alias("place"), (span["end"] + at).alias("end"))

        more = F.concat(state["found"], F.transform(part["secrets"], moved))
        found = F.when(F.size(part["secrets"]) > 0, more).otherwise(state["found"])
        return F.struct((state["at"] + F.length(part["text"])).alias("at"), found.alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    scanned = scan_parts(docs.select(*(c for c in docs.columns if c.lower() != "secrets")), allowed)
    return scanned.select("row.*", F.aggregate("parts", first, step, lambda state: state["found"]).alias("secrets"))


def secret_report(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every whole text of ``docs``.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, one row for each input row,
    repeated or not. ``spans`` lists ``kind:start:end`` by start, then kind, joined by commas;
    ``base_sha256`` is the digest of that list without the kind ``entropy``. Null and empty texts have
    no spans. Other columns are ignored; an empty table gives an empty result.
    """
    kinds = F.array(*(F.lit(form.kind) for form in FORMS), F.lit("entropy"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")

    def count(place: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["place"] == place)).cast("long")

    base = F.filter("secrets", lambda s: s["place"] < len(FORMS))
    return find_secrets(docs.select("doc_id", "text"), allowed).select(
        "doc_id",
        *(count(place).alias(f"n_{form.kind}") for place, form in enumerate(FORMS)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mark: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans get one mark."""

    def masked(part: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            before = F.substring(part["text"], state["at"] + 1, span["start"] - state["at"])
            text = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mark))).otherwise(state["text"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

        def finish(state: Column) -> Column:
            return F.concat(state["text"], F.substring(part["text"], state["at"] + 1, F.length(part["text"])))

        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        return F.aggregate(part["secrets"], first, step, finish)

    text = F.when(F.exists("parts", lambda p: F.size(p["secrets"]) > 0), F.array_join(F.transform("parts", masked), ""))
    text = F.coalesce(text, F.col("row.text"))
    return scan_parts(docs, allowed).select(F.col("row").withField("text", text).alias("row")).select("row.*")
