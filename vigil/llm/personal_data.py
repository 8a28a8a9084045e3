"""Find personal data by weak supervision, as column expressions.

Strict patterns give the certain spans: e-mail addresses, IP addresses, card
numbers that pass the Luhn test, and phone numbers. A wider pattern proposes
further candidates: digit groups, account numbers and key-like tokens. Three labelers vote
on every candidate, certain ones included: its shape (regex), a gazetteer of
leading digits and marks, and the words just before it (context). A two-class
mixture fitted by expectation-maximisation estimates how reliable each labeler
is; its posteriors train a logistic span classifier on the candidate's
features, and candidates that it accepts join the certain spans.

Both models are fitted on counts per vote and feature pattern, of which there
are at most a few hundred whatever the input size.

Null and empty texts have no spans. Positions are code points, end exclusive.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import bind, keep

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Kind, pattern. Possessive parts and look-behinds keep matching linear on
#: long runs without changing what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_TOKEN = "[A-Za-z0-9_]"
#: A group of digits that stands alone: not the start of a word, an address or a fraction.
_DIGITS = r"[0-9]++(?![A-Za-z0-9_@]|\.[0-9])"
#: An IBAN, in one piece or in groups of four.
_IBAN = (r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
         r"(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9_])")
_DOTTED_PHONE = r"[0-9]{3}\.[0-9]{3}\.[0-9]{4}(?![A-Za-z0-9_]|\.[0-9])"

#: Candidates beyond the certain spans: IBANs, tokens of letters and digits from
#: 8 characters, any token from 24, and 7 or more digits in one or more groups.
#: It is wide on purpose; the labelers and the classifier reject what is wrong.
CANDIDATES = (
    rf"(?<!{_TOKEN})(?:{_IBAN}"
    rf"|(?={_TOKEN}{{8}})(?=[0-9]*+[A-Za-z_])(?:(?=[A-Za-z_]*+[0-9])|(?={_TOKEN}{{24}})){_TOKEN}++"
    rf"|{_DOTTED_PHONE}"
    rf"|(?=\(?[0-9](?:[\x20()-]{{0,2}}[0-9]){{6}})\(?{_DIGITS}(?:[\x20()-]{{1,2}}+{_DIGITS})*+)"
)

#: Forms that hardly anything else has: social security and phone numbers, IBANs, key ids, long account numbers.
FORMS = (
    r"(?<![0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4})(?![0-9])"
    rf"|^{_IBAN}$|^AKIA[0-9A-Z]{{16}}$|^[0-9]{{12,19}}$"
)

#: Dates, spans of years, and words with a short number at the end.
HARMLESS = (
    r"^(?:(?:19|20)[0-9]{2}[\x20-]?[01][0-9][\x20-]?[0-3][0-9]|[0-3]?[0-9][\x20-][0-3]?[0-9][\x20-](?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2}[\x20-]{1,2}(?:19|20)[0-9]{2}|[A-Za-z_]+[0-9]{1,4})$"
)

#: Words that announce personal data or credentials when they stand before it.
CONTEXT = (
    "token|secret|password|passwd|api[_ -]?key|key|credential|card|account|iban|phone|tel|mobile|mail|"
    "address|ssn|social security|passport|konto|telefon|cuenta|tarjeta|compte|carte"
)
ANNOUNCED = rf"(?:^|[^a-z])(?:{CONTEXT})(?:\x20(?:no|nr|number|id|is))?[\x20.:=\"'#]*$"

#: Known beginnings: card issuers (of long numbers), key prefixes, country calling codes.
GAZETTEER = (
    r"^(?:(?=(?:[^0-9]*[0-9]){12})(?:4|5[1-5]|2[2-7]|3[47]|6011|65)|sk_|pk_|ghp_|AKIA|\+1|\+3[0-9]|\+4[0-9])"
)

CONTEXT_CHARS = 24
_SPAN = "struct<kind:string,start:bigint,end:bigint,word:string,before:string>"


def find(text: Column, kind: str, pattern: str) -> Column:
    """Matches of ``pattern``: kind, start, end, the match and what precedes it."""
    none = F.array().cast(f"array<{_SPAN}>")

    def place(words: Column, gaps: Column) -> Column:
        start = F.lit(0).cast("bigint")
        initial = F.struct(start.alias("at"), none.alias("spans"))

        def step(seen: Column, word: Column) -> Column:
            gap = F.get(gaps, F.size(seen["spans"]))
            begin = seen["at"] + F.length(gap)
            end = begin + F.length(word)
            span = F.struct(
                F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), word.alias("word"),
                F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).alias("before"))
            return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

        return F.aggregate(words, initial, step, lambda seen: seen["spans"])

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda words: F.when(F.size(words) == 0, none).otherwise(
            bind(F.split(text, pattern, -1), lambda gaps: place(words, gaps))),
    )


def _valid(kind: str, word: Column) -> Column:
    digits = F.regexp_replace(word, "[^0-9]", "")
    if kind == "ip":
        return word.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _keep_valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["word"]))


def certain_spans(text: Column) -> Column:
    """The strict patterns' spans, by kind as listed, then by start."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    return F.concat(*[
        F.when(needs.get(kind, F.lit(True)),
               _keep_valid(find(text, kind, pattern), kind))
        .otherwise(F.array().cast(f"array<{_SPAN}>"))
        for kind, pattern in PATTERNS.items()
    ])


def votes(span: Column) -> list[Column]:
    """1 for, -1 against, 0 no opinion: shape, gazetteer and context labelers."""
    word, before = span["word"], span["before"]
    mixed = word.rlike("[0-9]") & word.rlike("[A-Za-z]")
    digits = ~word.rlike("[A-Za-z]")
    shape = (F.when(word.contains("@") | word.startswith("+") | word.rlike(FORMS), 1).when(word.rlike(HARMLESS), -1)
             .when(mixed & (F.length(word) >= 24), 1).when(mixed | digits, 0).otherwise(-1))
    known = F.when(word.rlike(GAZETTEER), 1).when(digits, 0).otherwise(-1 * (~mixed).cast("int"))
    context = F.when(before.rlike(ANNOUNCED), 1).otherwise(0)
    return [shape, known, context]


def features(span: Column) -> list[Column]:
    """Yes-or-no features of the span classifier."""
    word, kind = span["word"], span["kind"]
    shape, known, context = votes(span)
    return [
        F.lit(True), kind == "account", kind == "secret", kind.isin(*PATTERNS),
        word.rlike("[0-9]"), word.rlike("[A-Za-z]"), F.length(word) >= 32,
        context == 1, known == 1, shape == 1, shape == -1,
    ]


def posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data per vote pattern, by expectation-maximisation."""
    if not patterns:
        return {}
    weight = {p: 1 / (1 + math.exp(-2.0 * sum(p))) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        # How often each labeler votes for (1) or against (-1) when it is (1) or
        # isn't (0) personal data. The prior counts say that labelers are better
        # than chance; they weigh as much as the data, so the classes can't swap.
        says = {}
        for c, k in itertools.product((0, 1), range(len(next(iter(patterns))))):
            count = {v: sum(n * (weight[p] if c else 1 - weight[p]) for p, n in patterns.items() if p[k] == v)
                     + (total + 1) * (2.0 if v == (1 if c else -1) else 0.2) for v in (-1, 1)}
            says |= {(c, k, v): n / sum(count.values()) for v, n in count.items()}
        for p in patterns:
            # No opinion is no evidence: without any vote the odds stay even.
            odds = sum(math.log(says[1, k, v] / says[0, k, v]) for k, v in enumerate(p) if v)
            weight[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return weight


def train_classifier(rows: list[tuple[tuple[bool, ...], float, int]], steps: int = 500) -> list[float]:
    """Logistic weights from (features, target probability, count) rows."""
    weights = [0.0] * (len(rows[0][0]) if rows else 0)
    total = sum(n for _, _, n in rows) or 1
    for _ in range(steps):
        slope = [-1e-3 * w for w in weights]
        for on, target, n in rows:
            error = target - 1 / (1 + math.exp(-sum(w for w, x in zip(weights, on, strict=True) if x)))
            for i, x in enumerate(on):
                slope[i] += error * n / total if x else 0.0
        weights = [w + 2.0 * g for w, g in zip(weights, slope, strict=True)]
    return weights


def candidate_spans(text: Column, base: Column) -> Column:
    """Further candidates that overlap none of the ``base`` spans."""
    number = lambda word: ~word.rlike("[A-Za-z]") | word.rlike(f"^{_IBAN}$")
    found = F.transform(find(text, "secret", CANDIDATES), lambda c: F.when(
        number(c["word"]), c.withField("kind", F.lit("account"))).otherwise(c))
    return F.filter(found, lambda c: ~F.exists(
        base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))


def fit(found: DataFrame, threshold: float) -> Callable[[Column], Column]:
    """The span classifier trained on ``base`` and ``more``: a column function span -> accepted."""
    span = F.col("span")
    counts = (
        found.select(F.explode(F.concat("base", "more")).alias("span"))
        .groupBy(F.array(*votes(span)).alias("votes"), F.array(*features(span)).alias("features"))
        .count().collect()
    )
    patterns: dict[tuple[int, ...], int] = {}
    for row in counts:
        patterns[tuple(row["votes"])] = patterns.get(tuple(row["votes"]), 0) + row["count"]
    weight = posteriors(patterns)
    # Each pattern counts once, or rare kinds of personal data would teach nothing.
    weights = train_classifier([(tuple(r["features"]), weight[tuple(r["votes"])], 1) for r in counts])
    if not weights:
        return lambda _: F.lit(False)
    cut = math.log(threshold / (1 - threshold))
    return lambda s: sum(
        (F.when(x, w).otherwise(0.0) for x, w in zip(features(s), weights, strict=True)), F.lit(0.0)) >= cut


def _found(docs: DataFrame, text_col: str, *kept: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    both = bind(certain_spans(text), lambda base: F.struct(
        base.alias("base"), candidate_spans(text, base).alias("more")))
    return keep(docs.select(*kept, both.alias("_s")).select(
        *[F.col(c) for c in docs.select(*kept).columns], "_s.base", "_s.more"), "candidate-spans")


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` (certain) and ``added`` spans."""
    found = _found(docs, text_col, F.col(id_col).alias("doc_id"))
    return found.select("doc_id", "base", F.filter("more", fit(found, threshold)).alias("added"))


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, s: Column) -> Column:
        gap = text.substr((seen["at"] + 1).cast("int"), F.greatest(s["start"] - seen["at"], F.lit(0)).cast("int"))
        mark = F.when(s["start"] >= seen["at"], F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                        F.concat(seen["parts"], F.array(mark)).alias("parts"))

    rest = lambda seen: F.concat(
        F.array_join(seen["parts"], ""), text.substr((seen["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, rest))


def mask_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date.

    Null texts stay null. The texts are masked in place: nothing is shuffled.
    """
    accepts = fit(_found(docs, "text"), threshold)
    text = F.col("text")
    changed = bind(certain_spans(text), lambda base: masked(
        text, F.concat(base, F.filter(candidate_spans(text, base), accepts))))
    if "n_chars" in docs.columns:
        # The generator keeps the masked text from being worked out twice.
        both = docs.withColumn("text", F.explode(F.array(changed)))
        return both.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.withColumn("text", changed)
