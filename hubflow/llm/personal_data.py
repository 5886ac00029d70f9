"""Finding personal data: patterns propose spans, checksums confirm them, context adjusts the score.

All work is done by built-in column functions.  Patterns are written with
possessive quantifiers and begin only where a run of their first characters
begins (or the last match ended), so that a long text takes linear time.

Kinds of a fixed form (email, ip, card, phone) count wherever their check passes.
Kinds that other numbers can resemble (iban, ssn, short_card) start from a score
of their own, gain ``CONTEXT_SCORE`` if a word such as "account" stands shortly
before them, and count from ``LEAST_SCORE`` on.

Defined results: a null or empty text has no spans; positions are code points,
the end exclusive; each row is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.sources.tables import table_scan

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.8
MATCHES_PER_LIST = 64


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_address(match: Column) -> Column:
    """Four numbers of at most 255."""
    return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def is_card(low: int, high: int) -> Callable[[Column], Column]:
    """A number of so many digits that passes the Luhn check."""
    return lambda match: (F.length(digits_of(match)).between(low, high)
                          & F.call_function("luhn_check", digits_of(match)))


def is_phone(match: Column) -> Column:
    return F.length(digits_of(match)).between(8, 15)


def is_iban(match: Column) -> Column:
    """With the first four characters last and letters as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 30), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), lambda rest, c:
                       F.when(c.between("0", "9"), rest * 10 + c.cast("int"))
                       .otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    sign: str  # a cheap pattern that every text with a match has
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float = 1.0
    context: str = ""


KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card(16, 19)),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", is_iban, 0.9, "iban|account|konto|cuenta|compte"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.5, "ssn|social security"),
    Kind("short_card", "[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", is_card(13, 15), 0.5, "card|karte|tarjeta|carte"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it names several times."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, kind: Kind) -> Column:
    """The spans of one kind: an array of (kind, start, end, score) in order."""
    # Matches and the texts between them alternate, so their lengths give the positions.
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    after = lambda at, p: at + F.length(p["gap"]) + F.length(p["match"])

    def step(acc: Column, pair: Column) -> Column:
        span = F.struct(F.lit(kind.name).alias("kind"), (acc["at"] + F.length(pair["gap"])).alias("start"), after(acc["at"], pair).alias("end"))
        found = F.array_append(acc["found"], span)
        if kind.valid:
            found = F.when(kind.valid(pair["match"]), found).otherwise(acc["found"])
        return F.struct(after(acc["at"], pair).alias("at"), found.alias("found"))

    def place(lists: Column) -> Column:
        begins = F.aggregate(lists, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
                             lambda acc, part: F.struct(F.aggregate(part, acc["at"], after).alias("at"), F.array_append(acc["begins"], acc["at"]).alias("begins")),
                             lambda acc: acc["begins"])
        return F.flatten(F.zip_with(lists, begins, lambda part, at: F.aggregate(
            part, F.struct(at.alias("at"), none.alias("found")), step, lambda acc: acc["found"])))

    # Each step of an aggregation copies what it has gathered, so the matches of a long text are placed in short lists.
    cut = lambda all_pairs: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_pairs) - 1, F.lit(0)) / MATCHES_PER_LIST).cast("int")),
                                        lambda n: F.slice(all_pairs, n * MATCHES_PER_LIST + 1, MATCHES_PER_LIST))
    placed = computed_once(computed_once(pairs, cut), place)
    before = lambda s: F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))))
    score = lambda s: F.lit(kind.score) + (F.when(before(s).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0) if kind.context else F.lit(0.0))
    scored = F.transform(placed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score(s).alias("score")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.sign), F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)).otherwise(empty)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and, for each kind, an array of its spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", *[spans(text, kind).alias(kind.name) for kind in KINDS])


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts, a digest of the fixed kinds' spans, and all spans."""
    found = find_personal_data(table_scan(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.concat(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.concat(*[kind.name for kind in KINDS])).alias("spans"))
