"""Personal data in texts, by patterns, checksums and the words nearby.

Everything runs as SQL expressions. A pattern's matches are found together with the text between
them, so that their positions follow from lengths. Repetitions are possessive where nothing that
follows could need them shorter: the matches are the same, and long runs neither backtrack nor nest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.tables import documents


class Kind(NamedTuple):
    pattern: str
    hint: str  # texts without a match of this are not searched further
    context: str  # words nearby that make a find likelier
    taken: int = 0  # characters that a match takes if it looks ahead for its find, group 1


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ DZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC SV", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{x.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{n - 4}}}" for n, x in IBAN_COUNTRIES.items())


KINDS = {
    "email": Kind(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", "mail|contact|write|schreib|correo|courriel",
    ),
    "ip": Kind(
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]", r"\bip\b|address|server|host|adresse",
    ),
    "card": Kind(r"[0-9](?:[ -]?+[0-9])++", "[0-9][ -]?[0-9]", "card|visa|credit|karte|carte|tarjeta|pay"),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobil|fax"),
    "iban": Kind(
        rf"(?<![A-Za-z0-9])(?=({_IBAN})(?![A-Za-z0-9]))[A-Z0-9]{{4}}",
        "[A-Z]{2}[0-9]{2}", "iban|bank|account|konto|compte|cuenta", taken=4,
    ),
}
#: A number up to 255, with any zeros before it.
IP_PART = "0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: The kinds of the first digest; IBANs come on top of them.
BASE = ["email", "ip", "card", "phone"]
#: Matches whose places are summed in one go; the sums of such blocks are then added up.
TOGETHER = 256
#: A checksum that fits by chance is weaker evidence than a format that is rare in itself.
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.9}
#: Code points before a find in which context words count, and what one adds to its score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.1


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check, at any length."""
    digits = F.transform(F.regexp_extract_all(F.reverse(number), F.lit("."), F.lit(0)), lambda x: x.cast("int"))
    values = F.transform(digits, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when divided by 97, letters counting from A = 10."""
    moved = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))
    values = F.transform(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), lambda x: F.when(x >= "A", F.ascii(x) - 55).otherwise(x.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: (F.when(x > 9, a * 100).otherwise(a * 10) + x) % 97) == 1


def _valid(kind: str, found: Column) -> Column:
    length = F.length(_digits(found))
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(length.between(13, 19), luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return length.between(9, 15)
    if kind == "iban":
        bare = F.replace(found, F.lit(" "), F.lit(""))
        return F.when(F.length(bare).between(15, 34), mod97(bare)).otherwise(False)
    return F.lit(True)


def _matches(kind: str) -> Column:
    """All matches of a pattern in the text, with the text between them: array<struct<found, before>>."""
    spec, text = KINDS[kind], F.col("text")
    found = F.regexp_extract_all(text, F.lit(spec.pattern), F.lit(1 if spec.taken else 0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, spec.pattern, -1).alias("before"))
    return F.when(text.rlike(spec.hint), F.filter(pairs, lambda x: x["found"].isNotNull()))


def _spans(kind: str, matches: Column) -> Column:
    """Valid matches with their code points and scores."""
    taken = KINDS[kind].taken
    size = F.lit(TOGETHER)
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(matches) - 1) / size), F.lit(0)).cast("int")), lambda i: F.slice(matches, i * size + 1, size))
    within = F.transform(blocks, lambda block: F.aggregate(
        block,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
        lambda a, x: F.struct(
            (a["end"] + F.length(x["before"]) + (F.lit(taken) if taken else F.length(x["found"]))).alias("end"),
            F.concat(a["starts"], F.array(a["end"] + F.length(x["before"]))).alias("starts"),
        ),
    ))
    at = F.aggregate(
        within,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<array<int>>").alias("starts")),
        lambda a, x: F.struct(
            (a["end"] + x["end"]).alias("end"),
            F.concat(a["starts"], F.array(F.transform(x["starts"], lambda start: start + a["end"]))).alias("starts"),
        ),
        lambda a: F.flatten(a["starts"]),
    )
    placed = F.filter(F.arrays_zip(matches.alias("m"), at.alias("start")), lambda x: _valid(kind, x["m"]["found"]))

    def span(x: Column) -> Column:
        near = F.lower(F.right(x["m"]["before"], F.lit(CONTEXT_CHARS))).rlike(KINDS[kind].context)
        score = F.lit(BASE_SCORE[kind]) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        end = x["start"] + F.length(x["m"]["found"])
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), end.alias("end"), score.alias("score"))

    return F.coalesce(F.transform(placed, span), F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find email and IP addresses, card and phone numbers and IBANs in each text.

    docs: doc_id and text; other columns are left aside. Returns doc_id and found, an array of
    (kind, start, end, score) by kind and then start, for each row. Positions count code points, and
    end is exclusive. Matches of a kind don't overlap; one that fails its check is dropped whole. IBANs have
    the length of their country, whatever follows, and are tried at every place where one could begin.
    Words nearby raise a score but never drop a find. A null or empty text has none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("doc_id", *(_matches(kind).alias(kind) for kind in KINDS))
    return matched.select("doc_id", F.concat(*(_spans(kind, F.col(kind)) for kind in KINDS)).alias("found"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(*kinds: str) -> Column:
    return F.filter("found", lambda x: x["kind"].isin(*kinds))


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(documents(spark, source_dir))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = _of_kind(*BASE)
    return found.select(
        "doc_id", *counts[: len(BASE)], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        counts[-1], F.transform("found", lambda x: F.round(x["score"], 2)).alias("scores"),
    )
