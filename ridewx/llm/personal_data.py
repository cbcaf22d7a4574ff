"""Find personal data in texts by weak supervision, with DataFrame functions only.

Strict patterns give the base spans: e-mail addresses, IP addresses, payment cards
and phone numbers. Looser patterns propose further spans, such as addresses written with "at" and
"dot", phone numbers without a country code, addresses with bracketed dots and cards with
unusual separators. Three labelers vote on every
proposal: the shape of the span (regular expressions), a gazetteer of domain
endings and number prefixes, and cue words before the span. Expectation-maximisation
estimates how reliable each labeler is. A naive Bayes classifier trained on the resulting
beliefs decides which proposals to add; besides the votes it sees the layout of the span and
the word before it, so it also learns cues that no labeler knows. Base spans always stay.

Null and empty texts have no spans. Positions are code points from 0, with exclusive ends. Rows are
independent given the fitted weights; added columns replace input columns of the same name.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewx.llm.storage import stored

# A match starts where no longer one could: after the last match or outside of a run of its characters.
# Possessive quantifiers match the same spans as greedy ones here, without deep recursion.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"(?: ?[(\[{]at[)\]}] ?| @ )", r"(?: ?[(\[{]dot[)\]}] ?| dot )"
LOOSE_PATTERNS = {
    # Either the dots are written out, or only the sign before the domain is.
    "email": rf"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{{1,64}}(?:(?:{_AT}|@| at )[A-Z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[A-Z0-9-]{{1,63}}){{0,4}}{_DOT}[A-Z]{{2,20}}"
             rf"|{_AT}[A-Z0-9-]{{1,63}}(?:\.[A-Z0-9-]{{2,63}}){{1,5}})(?![A-Z0-9-])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\[dot\]|\.)[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}([._/])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+./-])(?:\([0-9]{2,5}\) ?[0-9]{3,4}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
             r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,5})(?![0-9./-]?[0-9])",
}
KINDS = tuple(BASE_PATTERNS)
# Common endings of domain names.
DOMAIN_ENDINGS = ("com|net|org|edu|gov|mil|int|info|biz|name|pro|io|ai|app|dev|cloud|online|site|shop|tech|xyz|me|tv|cc|eu"
                  "|ar|at|au|be|bg|br|ca|ch|cl|cn|co|cz|de|dk|ee|es|fi|fr|gr|hk|hr|hu|id|ie|il|in|ir|is|it|jp|ke|kr|lt|lu|lv"
                  "|ma|mx|my|ng|nl|no|nz|pe|ph|pk|pl|pt|ro|rs|ru|sa|se|sg|si|sk|th|tr|tw|ua|uk|us|uy|ve|vn|za")
# Beginnings of card numbers by issuer, of addresses in use, and of phone numbers with an area code or trunk prefix.
NUMBER_BEGINNINGS = {"card": "^(?:4|5[1-5]|2[2-7]|3[4-7]|6(?:011|4|5))", "ip": "^(?:[1-9]|1?[0-9]{2}|2[01][0-9]|22[0-3])[^0-9]",
                     "phone": "^(?:[2-9][0-9]{2}[2-9]|0[1-9]|00[1-9])"}
# Words that announce or deny personal data.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell)\b",
}
DENIALS = r"(?i)\b(?:isbn|order|invoice|part|version|serial|item|release|section|model|score|batch)\b"
LABELERS = ("shape", "gazetteer", "context")
LEARNT = ("layout", "word")
CONTEXT_CHARS = 40
# Words before a span and layouts of spans are hashed into so many features of each kind.
HASHED_FEATURES = 48
ITERATIONS = 8
MIN_BELIEF = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_replace(value, r"[^0-9]+", ".").rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches with their places: the text between matches gives the distances."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, value: STRING>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.transform(F.filter(spans, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


# What a text must hold for a pattern to match at all: these tests are much cheaper.
_NEEDED = {"ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}


def _may_match(text: Column, kind: str) -> Column:
    return text.contains("@") if kind == "email" else text.rlike(_NEEDED[kind])


# The same for proposals.
_HINTS = {"email": r"[(\[{](?:at|AT|dot|DOT)[)\]}]| @ | (?:dot|DOT) ", "ip": r"[0-9](?:\[\.\]|\(\.\)|\[dot\])[0-9]",
          "card": r"[0-9]{4}[._/][0-9]{4}", "phone": r"[0-9]{2}[)./-]? ?[0-9]{2,8}[ ./-][0-9]{2}"}


def _may_propose(text: Column, kind: str) -> Column:
    return text.rlike(_HINTS[kind])


def _proposals(text: Column, base: Column) -> Column:
    """Loose spans that touch no base span, with the labelers' votes (1, -1 or 0)."""
    def voted(span: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS + 1),
                             F.least(span["start"], F.lit(CONTEXT_CHARS)))
        value, kind = span["value"], span["kind"]

        def of_kind(test) -> Column:
            """The test of the span's own kind."""
            return F.coalesce(*[F.when(kind == k, test(k)) for k in KINDS])

        shapes = {"email": r"(?i)[(\[{](?:at|dot)[)\]}]|@", "ip": r"[\[(]", "card": r"^[0-9]{4}(.)[0-9]{4}\1", "phone": r"^\(|-|^0"}
        shape = F.when(of_kind(lambda k: value.rlike(shapes[k])), 1).otherwise(-1)
        known = F.when(of_kind(lambda k: value.rlike(rf"(?i)[^A-Z0-9-](?:{DOMAIN_ENDINGS})$") if k == "email" else
                               (value if k == "ip" else _digits(value)).rlike(NUMBER_BEGINNINGS[k])), 1).otherwise(-1)
        context = F.when(of_kind(lambda k: before.rlike(CUES[k])), 1).when(before.rlike(DENIALS), -1).otherwise(0)
        layout = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9")
        word = F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1))
        hashed = [F.pmod(F.xxhash64(x), F.lit(HASHED_FEATURES)).cast("int") for x in (layout, word)]
        return F.struct(*[span[n].alias(n) for n in ("start", "order", "end", "kind", "value")],
                        shape.alias("shape"), known.alias("gazetteer"), context.alias("context"),
                        hashed[0].alias("layout"), hashed[1].alias("word"))

    loose = [F.when(_may_propose(text, k), _spans(text, k, p)).otherwise(_nothing()) for k, p in LOOSE_PATTERNS.items()]
    return F.transform(F.filter(F.concat(*loose), lambda s: ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))), voted)


def _nothing() -> Column:
    return F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, `order`: INT, end: INT, kind: STRING, value: STRING>>)")


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add base_spans and proposals to each row."""
    value = F.coalesce(F.col(text), F.lit(""))
    found = [F.when(_may_match(value, k), _spans(value, k, p)).otherwise(_nothing()) for k, p in BASE_PATTERNS.items()]
    return (docs.withColumn("base_spans", F.array_sort(F.concat(*found)))
            .withColumn("proposals", _proposals(value, F.col("base_spans"))))


def fit_weights(candidates: DataFrame) -> dict[str, float]:
    """Log-odds of the final classifier by feature, learnt without labels.

    Only sums by feature are gathered, whose number is fixed.
    """
    votes = stored(candidates.select(F.explode("proposals").alias("s"))
                   .groupBy("s.kind", *[f"s.{n}" for n in (*LABELERS, *LEARNT)]).agg(F.count("*").alias("n")), "votes")
    # At first, the majority of the votes is believed.
    belief = 1 / (1 + F.exp(-sum((F.col(n) for n in LABELERS), F.lit(0))))
    for _ in range(ITERATIONS):
        believed = votes.withColumn("yes", F.col("n") * belief).withColumn("no", F.col("n") * (1 - belief))
        sums = believed.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), *[
            F.sum(F.when(F.col(n) == v, F.col(side)).otherwise(0)).alias(f"{n}{v}{side}")
            for n in LABELERS for v in (-1, 0, 1) for side in ("yes", "no")]).first()
        if sums.yes is None:
            return {}
        odds = F.lit(math.log((sums.yes + 1) / (sums.no + 1)))
        for n in LABELERS:
            for v in (-1, 0, 1):
                ratio = (sums[f"{n}{v}yes"] + 1) / (sums.yes + 3) / ((sums[f"{n}{v}no"] + 1) / (sums.no + 3))
                odds += F.when(F.col(n) == v, math.log(ratio)).otherwise(0.0)
        belief = 1 / (1 + F.exp(-odds))
    believed = votes.withColumn("yes", F.col("n") * belief).withColumn("no", F.col("n") * (1 - belief))
    rows = (believed.select("yes", "no", F.explode(_features(F.col)).alias("feature")).groupBy("feature")
            .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).collect())
    total = next(r for r in rows if r.feature == "any")
    bias = math.log((total.yes + 1) / (total.no + 1))
    return {"any": bias} | {r.feature: math.log((r.yes + 1) / (total.yes + 3)) - math.log((r.no + 1) / (total.no + 3))
                            for r in rows if r.feature != "any"}


def _features(field) -> Column:
    return F.array(F.lit("any"), *[F.concat_ws(":", field("kind"), F.lit(n), field(n).cast("string")) for n in (*LABELERS, *LEARNT)])


def with_spans(candidates: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add spans: all base spans and the proposals that the classifier accepts, in order."""
    if not weights:
        return candidates.withColumn("spans", F.col("base_spans"))
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    least = math.log(MIN_BELIEF / (1 - MIN_BELIEF))

    def accepted(span: Column) -> Column:
        return F.aggregate(_features(lambda n: span[n]), F.lit(0.0),
                           lambda total, f: total + F.coalesce(table[f], F.lit(0.0))) >= least

    added = F.transform(F.filter("proposals", accepted), lambda s: F.struct(
        *[s[n].alias(n) for n in ("start", "order", "end", "kind", "value")]))
    return candidates.withColumn("spans", F.array_sort(F.concat("base_spans", added)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add base_spans, proposals and spans; each span has start, end, kind and value."""
    value = F.coalesce(F.col(text), F.lit(""))
    doubtful = docs.select(text).filter(reduce(or_, [_may_propose(value, k) for k in KINDS]))
    return with_spans(with_candidates(docs, text), fit_weights(with_candidates(doubtful, text)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        tag = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(F.concat(gap, tag))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS ARRAY<STRING>)").alias("parts"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
