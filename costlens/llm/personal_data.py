"""Find and mask personal data in whole texts, with built-in SQL functions only.

Regular expressions propose spans, checksums and number ranges confirm them,
and words nearby adjust the score of the kinds that no checksum settles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans that score less are dropped.
LEAST_SCORE = 0.6
#: Characters before and after a span in which its context words count.
NEARBY = 40


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    last = F.length(number)

    def add(total: Column, i: Column) -> Column:
        digit = number.substr(last - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), last - 1), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves the remainder 1."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks.

    `hint` is a cheap test that every text with a match passes.  `confirm`
    turns matches down; `score` is the trust in a confirmed match, and
    `context` (a pattern for lower-case text nearby) adds 0.4 to it.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda found: F.length(digits(found)).between(low, high)


# Possessive quantifiers and the tests before a match keep the search linear in
# texts with very long runs; they do not change what matches.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: t.contains("@"), lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda t: t.rlike("[0-9]"), lambda m: F.when(_between(13, 19)(m), luhn(digits(m))).otherwise(False)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+"), _between(9, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", lambda t: t.rlike("[A-Z]{2}[0-9]{2}"), lambda m: mod97(F.replace(m, F.lit(" "), F.lit("")))),
    Kind("local_phone", r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", lambda t: t.rlike("[0-9]{4}"), lambda m: F.lit(True), 0.4, "phone|tel|call|mobile|fax|contact"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t: t.rlike("[0-9]-[0-9]{2}-[0-9]"), lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social|national id|tax id"),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: kind, start, end (code points, end exclusive) and score."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def step(done: Column, i: Column) -> Column:
        gap, match = F.get(gaps, i), F.get(found, i)
        start = done["at"] + F.length(gap)
        score = F.lit(kind.score)
        if kind.context:
            near = F.lower(F.concat(F.right(gap, F.lit(NEARBY)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(NEARBY))))
            score = score + F.when(near.rlike(kind.context), 0.4).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), score.alias("score"))
        held = F.when(kind.confirm(match) & (score >= LEAST_SCORE), F.array(span)).otherwise(none)
        return F.struct((start + F.length(match)).alias("at"), F.concat(done["spans"], held).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    every = F.sequence(F.lit(0), F.size(found) - 1)
    return F.when(kind.hint(text) & (F.size(found) > 0), F.aggregate(every, start, step)["spans"]).otherwise(none)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, text, and `spans`, an array of kind, start, end and score.

    Spans are ordered by kind as in `KINDS`, then by start; those of one kind
    do not overlap.  A null text has none.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text", F.concat(*(spans_of(text, k) for k in KINDS)).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans are masked as one, under the kind of the first.  Texts
    without personal data, and null ones, stay as they are, as do all other columns.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.sort_array(F.transform(F.concat(*(spans_of(text, k) for k in KINDS)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        longer = F.struct(F.concat(done["out"], before, F.lit("<"), span["kind"], F.lit(">")).alias("out"), span["end"].alias("at"))
        return F.when(span["start"] >= done["at"], longer).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at")))

    held = docs.withColumn("__spans", spans)
    done = F.aggregate("__spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return held.withColumn("text", F.when(F.size("__spans") > 0, done).otherwise(F.col("text"))).drop("__spans")
