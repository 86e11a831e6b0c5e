"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression. A pattern's matches and the text between
them give the positions, so no text is searched twice for the same match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a match in which a context word counts.
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5
# A number with a name of its own right before it is not one of the list before that name.
_OTHER_NUMBER = r"(?i)\b(?:part|serial|model|order|invoice)(?:\x20(?:no|number))?\W*$"
_RUN = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _letters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right doubled, the sum a multiple of 10."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    values = F.transform(
        _letters(F.reverse(_digits(match))), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end and letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(_letters(turned), F.lit(0), step) == 1


def _byte_parts(match: Column) -> Column:
    short = lambda p: F.regexp_replace(p, "^0+", "")
    small = lambda p: F.when(F.length(short(p)) <= 3, F.concat(F.lit("0"), short(p)).cast("int") <= 255).otherwise(False)
    return F.forall(F.split(match, r"\."), small)


# Countries by the length of their account numbers, those included that use such numbers unregistered.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of their country's length, so that words after them stay outside."""
    of_length = [f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check, its score and the words that raise it."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    hint: str  # a pattern that every text with a match has, quicker to look for


# Possessive quantifiers keep long runs linear. A match can only begin where its
# run of characters begins, or right after the match before it.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        "mail|contact|write|schreib|correo|courriel",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _byte_parts,
        0.6,
        r"\bip\b|address|host|server|adresse",
        r"[0-9]\.[0-9]",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.when(F.length(_digits(m)).between(13, 19), luhn(m)).otherwise(False),
        0.8,
        "card|visa|credit|karte|tarjeta|carte",
        r"[0-9][\x20-]?[0-9]",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.7,
        r"phone|call|\btel|mobil|fax|anruf|llam",
        r"\+[0-9]",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        mod97,
        0.8,
        "iban|account|konto|cuenta|compte|bank",
        "[A-Z]{2}[0-9]{2}",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        r"\bssn\b|social security|national id|tax id",
        "[0-9]-[0-9]",
    ),
)
# Kinds whose checked matches count whatever stands near them.
BASE = ("email", "ip", "card", "phone")


def running_totals(values: Column) -> Column:
    """Sums of all elements up to each one.

    Totals grow within runs of elements and then between runs, since adding to
    an array copies it.
    """
    add = lambda totals, v: F.array_append(totals, F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0)) + v)
    totals = lambda part: F.aggregate(part, F.array().cast("array<int>"), add)
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_RUN))
    runs = F.transform(starts, lambda i: totals(F.slice(values, i, F.lit(_RUN))))
    ahead = F.aggregate(
        runs, F.array(F.lit(0)), lambda sums, r: F.array_append(sums, F.element_at(sums, -1) + F.coalesce(F.try_element_at(r, F.lit(-1)), F.lit(0)))
    )
    return F.flatten(F.zip_with(runs, F.slice(ahead, F.lit(1), F.size(runs)), lambda r, s: F.transform(r, lambda v: v + s)))


def _contexts(matches: Column, between: Column) -> Column:
    """The characters of the text before each match, earlier matches included, in which context words count."""
    last = lambda text: F.right(text, F.lit(CONTEXT_CHARS))
    # Each match with the text after it. A match has two characters or more, so half as many pieces fill a context.
    pieces = F.zip_with(F.concat(F.array(F.lit("")), matches), between, lambda m, b: last(F.concat(m, b)))
    most = CONTEXT_CHARS // 2
    joined = lambda p: F.transform(
        p, lambda _, i: last(F.array_join(F.slice(p, F.greatest(i - most + 2, F.lit(1)), F.least(i + 1, F.lit(most))), ""))
    )
    # As an array's only element, the pieces are made once and not again for every match.
    whole = F.flatten(F.transform(F.array(pieces), joined))
    return F.zip_with(whole, between, lambda w, b: F.when(last(b).rlike(_OTHER_NUMBER), last(b)).otherwise(w))


def _score(kind: Kind, match: Column, context: Column) -> Column:
    near = F.lower(context).rlike(kind.context)
    return F.when(kind.check(match), F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_GAIN).otherwise(0.0))).otherwise(0.0)


def _search(docs: DataFrame, kind: Kind, text: str) -> DataFrame:
    """Add the matches of a kind, the text between them and their contexts to the rows that have any; NULL to the others."""
    matches = F.when(F.col(text).rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    found = docs.withColumn("_matches", matches).withColumn(
        "_between", F.when(F.size("_matches") > 0, F.split(text, kind.pattern, -1))
    )
    return found.withColumn("_contexts", _contexts(F.col("_matches"), F.col("_between")))


SPAN = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: kind, start, end (exclusive, in code points) and score.

    Spans come by kind in the order of ``KINDS``, then by start. NULL and empty texts
    have none. Rows map one to one; other columns are ignored.
    """
    found = docs.select("doc_id", "text")
    for kind in KINDS:
        found = _search(found, kind, "text")
        found = found.withColumn(
            "_ends",
            F.when(
                F.col("_between").isNotNull(),
                F.zip_with("_between", "_matches", lambda b, m: F.length(b) + F.coalesce(F.length(m), F.lit(0))),
            ),
        )
        spans = F.zip_with(
            F.arrays_zip("_matches", "_contexts"),
            running_totals(F.col("_ends")),
            lambda z, end: F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(z["_matches"])).alias("start"),
                end.alias("end"),
                _score(kind, z["_matches"], z["_contexts"]).alias("score"),
            ),
        )
        good = F.filter(spans, lambda s: s["start"].isNotNull() & (s["score"] >= LEAST_SCORE))
        found = found.withColumn(
            f"_{kind.name}", F.when(F.col("_between").isNotNull(), good).otherwise(F.array().cast(SPAN)).cast(SPAN)
        ).drop("_matches", "_between", "_contexts", "_ends")
    return found.select("doc_id", F.concat(*[f"_{k.name}" for k in KINDS]).alias("spans"))


# Wide kinds first, so that a part of them is not taken for another kind.
REDACTION_ORDER = ("email", "iban", "phone", "ip", "card", "national_id")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every confirmed match in ``text`` replaced by its kind in brackets; other columns stay.

    NULL and empty texts stay as they are.
    """
    kinds = {k.name: k for k in KINDS}
    found = docs.select(F.struct("*").alias("row"), "text")
    for name in REDACTION_ORDER:
        kind = kinds[name]
        # After the last piece of text between matches there is no match.
        good = lambda z, k=kind: _score(k, z["_matches"], z["_contexts"]) >= LEAST_SCORE
        shown = F.transform(
            F.arrays_zip("_between", "_matches", "_contexts"),
            lambda z: F.concat(
                z["_between"],
                F.when(z["_matches"].isNull(), "").when(good(z), f"[{name}]").otherwise(z["_matches"]),
            ),
        )
        found = _search(found, kind, "text")
        found = found.withColumn("text", F.when(F.col("_between").isNotNull(), F.array_join(shown, "")).otherwise(F.col("text")))
        found = found.drop("_matches", "_between", "_contexts")
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, and all spans written as ``kind:start:end``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
