"""Find and mask personal data in text.

Regular expressions propose spans, validators confirm them and nearby words
adjust their score. All of it is column expressions, evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a match in which context words count.
NEAR = 40
#: Matches whose positions are added up at a time.
PART = 300
#: Characters of a bank account number, and the countries that use this length.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    reverse = F.split(F.reverse(number), "")
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 1, F.translate(d, "123456789", "246813579")).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces has valid check digits: rearranged, it is 1 modulo 97."""
    turned = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")
    letter = lambda ch: F.ascii(ch) - F.lit(55)  # A is 10
    return F.aggregate(turned, F.lit(0), lambda rest, ch: F.when(ch == "", rest)
                       .when(ch.between("0", "9"), (rest * 10 + F.ascii(ch) - 48) % 97)
                       .otherwise((rest * 100 + letter(ch)) % 97)) == 1


def _account_pattern() -> str:
    """Account numbers in groups of four or without spaces, each as long as its country's are."""
    kinds = []
    for length, countries in ACCOUNTS.items():
        fours, rest = divmod(length - 4, 4)
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


def _small_parts(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                    & (F.coalesce(F.substring(F.ltrim(part, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255))


@dataclass(frozen=True)
class Kind:
    """``hint`` is a plain substring without which a text cannot match; ``least`` the score needed to report."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""
    least: float = 0.0


# A pattern that starts with a repeated class may start only at the beginning of
# such a run, or where the previous match ended (\G): starting later inside the
# run cannot help, and trying would take quadratic time on long runs. For the
# same reason repetitions do not give back what they took.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|write|address", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, "ip|host|server|login|address", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.length(digits(m)).between(12, 19) & passes_luhn(digits(m)), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", _account_pattern(),
         lambda m: passes_mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|transfer"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social|security", "-", 0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running(steps: Column, start: Column, length: Callable[[Column], Column], made: Callable[[Column, Column], Column], kind: str) -> Column:
    """``made(step, at)`` of every step, ``at`` being ``start`` and the lengths of the steps before; nulls are left out."""
    def add(done: Column, step: Column) -> Column:
        new = made(step, done["at"])
        return F.struct((done["at"] + length(step)).alias("at"),
                        F.when(new.isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(new))).alias("out"))
    return F.aggregate(steps, F.struct(start.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), add, lambda done: done["out"])


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed matches of one kind as structs (start, order, kind, end, score), in the order of the text."""
    # The text between matches gives their positions, as the expressions that list matches don't.
    steps = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(NEAR)).alias("near"),
                                                   match.alias("match")))
    shape = "struct<start:int,order:int,kind:string,end:int,score:double>"
    length = lambda step: step["gap"] + F.coalesce(F.length(step["match"]), F.lit(0))

    def span(step: Column, at: Column) -> Column:
        score = F.round(kind.score + F.when(F.lower(step["near"]).rlike(kind.context), 0.2).otherwise(0.0), 2)
        found = F.struct((at + step["gap"]).alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                         (at + length(step)).alias("end"), score.alias("score"))
        return F.when(step["match"].isNotNull() & kind.valid(step["match"]) & (score >= kind.least), found)

    # Adding to an array copies it, so very many matches are taken in parts.
    def in_parts(steps: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / PART).cast("int")), lambda i: F.slice(steps, i * PART + 1, F.lit(PART)))
        return _let(parts, lambda parts: F.flatten(F.zip_with(
            parts, _running(parts, F.lit(0), lambda part: F.aggregate(part, F.lit(0), lambda total, step: total + length(step)), lambda _, at: at, "int"),
            lambda part, start: _running(part, start, length, span, shape))))

    spans = _let(steps, lambda steps: F.when(F.size(steps) > PART, in_parts(steps)).otherwise(_running(steps, F.lit(0), length, span, shape)))
    return F.when(F.contains(text, F.lit(kind.hint)), spans).otherwise(F.array().cast(f"array<{shape}>")) if kind.hint else spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, found) with one row per input row; ``found`` is sorted by start, then in the order of KINDS.

    ``found`` holds structs (start, order, kind, end, score), offsets counted in
    characters, end exclusive. E-mail and internet addresses, payment cards and
    phone numbers are reported whatever their context, bank accounts by their
    check digits, and social security numbers only if a word before them says
    so. Matches of one kind don't overlap. A null text counts as empty. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, kind, i) for i, kind in enumerate(KINDS))))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), found.alias("found"))


def mask(found: DataFrame) -> DataFrame:
    """(doc_id, text) with every span replaced by its kind in angle brackets; of overlapping spans, the first."""
    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.when(fresh, span["end"]).otherwise(done["at"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
                        .otherwise(done["out"]).alias("out"))

    masked = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("doc_id", masked.alias("text"))
