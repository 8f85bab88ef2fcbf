"""Personal data found by patterns, checksums and context, in SQL expressions only.

For each kind a regular expression proposes spans, leftmost first and without
overlap. A checksum or a numeric range confirms or drops each one: Luhn for
card numbers, mod 97 for international bank accounts, parts up to 255 for
network addresses, the number of digits for phones. A word such as "phone" or
"card" shortly before a span raises its score.

Patterns are possessive and start only where a run of their characters starts
(or a previous match ended), so one very long run costs linear time. Offsets
count code points, end exclusive. Null texts have no spans; repeated rows get
equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words count.
CONTEXT = 40
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNTS = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()]
#: Matches are placed by groups of this many, so that a text full of them costs little more than its length.
GROUP = 256


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found; ``hint`` is a character that every match has, if any."""

    name: str
    pattern: str
    score: float
    context: str
    hint: str = ""


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|contact|write", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server|login", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|master|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|cell|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{'|'.join(ACCOUNTS)})(?![A-Za-z0-9])", 0.8,
         "iban|account|bank|konto|compte|cuenta"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    compact = F.replace(account, F.lit(" "))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed span is what it looks like."""
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits(match)).between(13, 19), luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    if kind == "iban":
        return mod97(match)
    return F.lit(True)


SPAN = "struct<kind:string,start:int,end:int,score:double>"


def pieces(text: Column, kind: Kind) -> Column:
    """The text between matches of a kind and the matches; null if there can't be any."""
    possible = text.contains(kind.hint) if kind.hint else text.rlike("[0-9][0-9 -]{8}" if kind.name == "card" else "[A-Z]{2}[0-9]{2}")
    return F.when(possible, F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")))


def spans(found: Column, kind: Kind) -> Column:
    """Array of confirmed spans from :func:`pieces`, whose lengths add up to the offsets."""
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))
        kept = F.when(piece["match"].isNotNull() & confirmed(kind.name, piece["match"]),
                      F.concat(state["spans"], F.array(span.cast(SPAN)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        inner = F.aggregate(group, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(inner), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["groups"], F.array(new["spans"])).alias("groups")))[0]

    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / GROUP).cast("int")), lambda i: F.slice(found, i * GROUP + 1, GROUP))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
    return F.when(found.isNull(), none).otherwise(F.flatten(F.aggregate(groups, start, add_group, lambda state: state["groups"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and one array of spans for each kind, named after it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *[pieces(text, kind).alias(kind.name) for kind in KINDS])
    return found.select("doc_id", *[spans(F.col(kind.name), kind).alias(kind.name) for kind in KINDS])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
