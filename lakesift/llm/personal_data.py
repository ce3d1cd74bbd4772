"""Personal data in texts: spans of e-mail and IP addresses, card and phone numbers, accounts.

Regular expressions propose spans. Checks confirm them: numeric ranges,
digit counts, the Luhn sum of card numbers and the mod-97 sum of
international bank accounts. Every kind has a score for what its form and
checks prove; a word that belongs to it shortly before the span adds to the
score, and spans below the threshold are dropped. The first four kinds pass
by their checks alone. Identity numbers have no checksum and count only next
to such a word.

Everything is a column expression on the text, in one pass and without a
shuffle. The patterns are written so that the regular expression engine
never backtracks into a long run or recurses per repetition, which keeps
very long texts safe.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table

THRESHOLD = 0.5
#: What a word of the kind's own context adds to a score, and how far before the span it may stand.
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40
#: Starts a run of the given characters, or goes on where the last match ended.
RUN_START = r"(?:\G|(?<![{}]))"


#: Characters of an international bank account number, and the countries whose numbers have so many.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Accounts of their country's length in groups of four; other countries' end with the last group."""
    known = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        known.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    listed = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _luhn(match: Column) -> Column:
    backwards = F.reverse(_digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(backwards)), F.lit(0), add) % 10 == 0


def _mod97(match: Column) -> Column:
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)  # 0-9 stand for themselves, A-Z for 10-35
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """How spans of one kind are found: ``needs`` is a cheap test that a text can hold any."""

    name: str
    pattern: str
    needs: str
    check: object
    score: float
    context: tuple[str, ...] = field(default=())


BASE_KINDS = (
    Kind(
        "email",
        RUN_START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m: F.lit(True),
        0.9,
        ("mail", "contact"),
    ),
    Kind("ip", RUN_START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _parts_fit, 0.6, ("ip", "host", "server")),
    # A whole run of digits with single spaces or dashes between them, if it has 13 to 19 digits.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
        "",
        _luhn,
        0.7,
        ("card", "visa", "credit", "payment"),
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda m: F.char_length(_digits(m)).between(9, 15),
        0.6,
        ("phone", "call", "tel", "mobile"),
    ),
)
MORE_KINDS = (
    Kind(
        "iban",
        _account_pattern(),
        "",
        _mod97,
        0.7,
        ("iban", "account", "bank"),
    ),
    Kind(
        "id_number",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        lambda m: F.lit(True),
        0.3,
        ("ssn", "social security", "identity number", "tax number"),
    ),
)


def _found(text: Column, kind: Kind) -> Column:
    """The kind's spans in order, as structs of kind, start, end (exclusive, in code points) and score."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    lengths = F.transform(matches, F.char_length)
    gaps = F.transform(F.split(text, kind.pattern, -1), F.char_length)

    def place(state: Column, i: Column) -> Column:
        start = state["at"] + F.get(gaps, i)
        return F.struct(
            F.concat(state["starts"], F.array(start)).alias("starts"), (start + F.get(lengths, i)).alias("at")
        )

    nothing = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).cast("int").alias("at"))
    starts = F.aggregate(F.transform(matches, lambda _, i: i), nothing, place)["starts"]

    def span(match: Column, start: Column) -> Column:
        before = F.lower(F.substr(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS))))
        near = before.rlike(r"\b(?:" + "|".join(kind.context) + r")\b")
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        ok = F.when(kind.check(match), score)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.char_length(match)).alias("end"), ok.alias("score")
        )

    spans = F.filter(F.zip_with(matches, starts, span), lambda s: s["score"] >= THRESHOLD)
    possible = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(possible & text.rlike(kind.pattern), spans).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_spans(docs: DataFrame, text_col: str, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """``docs`` with ``pii_spans``: all spans by kind in the given order, then by start.

    Spans of one kind never overlap; those of different kinds can. Null and
    empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("pii_spans", F.concat(*[_found(text, kind) for kind in kinds]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the base kinds' spans, and all spans."""
    found = find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")

    def only(*names: str) -> Column:
        return F.filter("pii_spans", lambda s: s["kind"].isin(*names))

    names = [k.name for k in BASE_KINDS]
    counts = [F.size(only(n)).cast("bigint").alias(f"n_{n}") for n in names]
    return found.select("doc_id", *counts, F.sha2(_listed(only(*names)), 256).alias("base_sha256"), _listed(F.col("pii_spans")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as [EMAIL].

    Of overlapping spans, the first one names the replacement of all.
    """
    found = find_spans(docs, text_col)
    by_place = F.transform("pii_spans", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind")]))
    in_order = F.array_sort(by_place)

    def replace(state: Column, s: Column) -> Column:
        between = F.substr(F.col(text_col), state["at"] + 1, s["start"] - state["at"])
        added = F.when(s["start"] < state["at"], F.lit("")).otherwise(F.concat(between, F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.concat(state["out"], added).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(in_order, start, replace, lambda state: F.concat(state["out"], F.substr(F.col(text_col), state["at"] + 1)))
    return found.withColumn(text_col, F.when(F.size("pii_spans") > 0, done).otherwise(F.col(text_col))).drop("pii_spans")
