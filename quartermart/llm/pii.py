"""Personal data in text: fixed patterns, and a span classifier trained without labels.

Spans of the fixed patterns (e-mail and IP addresses, card and phone numbers) always count. Looser
patterns propose further spans: phone numbers without a country code, spelled-out e-mail addresses,
and secrets such as passwords. Four labelers judge every span: its shape (regex), words that
announce such data (gazetteer), its surroundings (context) and the variety of its characters.
Expectation-maximisation estimates from their agreement how reliable each one is and how likely each
span is personal data; a logistic classifier learns from those estimates and decides on the proposed
spans. Everything over texts and spans is a DataFrame operation; the driver only sees counts of vote
patterns, of which there are at most 5 kinds x 2**6.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quartermart.llm.store import stored

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Two code points that stand for no character; they mark matches.
OPEN, CLOSE = "\ufdd0", "\ufdd1"

LOCAL, LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
#: Parts of a text whose lengths are added up together.
TOGETHER = 128
#: Possessive repeats and look-behinds keep these linear in the text's length.
FIXED = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[{LABEL}]++(?:\.[{LABEL}]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET_NAMES = "password|passwd|secret|token|api_key|apikey|access_key|Password|Secret|Token|PASSWORD|SECRET|TOKEN|API_KEY"
PROPOSED = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]{{2,64}}+ ?[\[(]at[\])] ?[{LABEL}]{{2,64}}+(?: ?[\[(]dot[\])] ?[{LABEL}]{{2,64}}+){{1,4}}",
    "phone": r"(?=[(0-9])(?<![0-9+.()-]|[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9]|[ .-][0-9])",
    "secret": rf"[=:](?<=(?:{SECRET_NAMES})[ \t]{{0,3}}[=:])[ \t]{{0,3}}[\"']?[^\s\"']{{6,}}+",
}
#: Texts without any of these have no match.
NEEDS = {FIXED["email"]: ["@"], PROPOSED["email"]: ["(at)", "[at]"]}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SHAPES = {
    "email": r"^[A-Za-z0-9][^@\s]*(?:@| ?[\[(]at[\])]).*[A-Za-z]{2,}$",
    "ip": r"^(?:[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|\(?[2-9])[0-9 ().-]{8,}$",
    "secret": r"^(?=.*[0-9])[^\s]{8,}$",
}
ANNOUNCING = r"(?i)(?:mail|contact|kontakt|correo|call|phone|tel|mobile|fax|card|visa|carte|karte|tarjeta|account|login|user|host|server|address|adresse|password|secret|token|key)"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value made once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``end``, ``value``, 24 characters ``before`` and one ``after``.

    Places are sums of the lengths of the parts before, added up within groups of parts and over groups.
    """
    total = lambda lengths: F.aggregate(lengths, F.lit(0), add)
    add = lambda a, b: a + b
    upto = lambda n: F.sequence(F.lit(0), n - 1)

    def located(parts: Column, lengths: Column, starts: Column) -> Column:
        def span(i: Column) -> Column:
            part, group = F.get(parts, i), F.floor(i / TOGETHER).cast("int")
            value = F.substring_index(part, CLOSE, 1)
            start = F.get(starts, group) + total(F.slice(lengths, group * TOGETHER + 1, i % TOGETHER))
            # five parts with matches hold at least 24 characters
            before = F.array_join(F.slice(parts, F.greatest(i - 4, F.lit(1)), F.least(i, F.lit(5))), "")
            return F.struct(
                start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                F.right(F.replace(before, F.lit(CLOSE), F.lit("")), F.lit(24)).alias("before"), F.substring(part, F.length(value) + 2, F.lit(1)).alias("after"),
            )

        return F.transform(F.slice(upto(F.size(parts)), F.lit(2), F.size(parts)), span)

    def add_up(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.length(part) - F.contains(part, F.lit(CLOSE)).cast("int"))
        groups = lambda lengths: F.transform(upto(F.ceil(F.size(lengths) / TOGETHER).cast("int")), lambda k: total(F.slice(lengths, k * TOGETHER + 1, TOGETHER)))
        starts = lambda sums: F.transform(upto(F.size(sums)), lambda k: total(F.slice(sums, F.lit(1), k)))
        return bound(lengths, lambda lengths: bound(bound(groups(lengths), starts), lambda starts: located(parts, lengths, starts)))

    marked = F.regexp_replace(text, F.lit(f"({pattern})"), F.lit(f"{OPEN}$1{CLOSE}"))
    return bound(F.split(marked, OPEN), add_up)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(number, F.length(number) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, span: Column) -> Column:
    value, number = span["value"], digits(span["value"])
    if kind == "ip":
        return value.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$")
    if kind == "card":
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(10, 15)
    return F.lit(True)


def judged(kind: str, fixed: bool, span: Column) -> Column:
    """A span's place with its labelers' votes (and two more traits) as one number."""
    value = span["value"]
    start = span["start"]
    if kind == "secret":
        value = F.regexp_extract(value, r"[=:][ \t]*[\"']?([^\s\"']+)$", 1)
        start = span["end"] - F.length(value)
    varied = F.size(F.array_distinct(F.split(F.lower(value), ""))) >= F.least(F.length(value) / 3, F.lit(5))
    alone = (F.right(span["before"], F.lit(1)).rlike(r"^[\s\"'(\[<:,;]?$")) & span["after"].rlike(r"^[\s\"')\]>.,;:!?]?$")
    traits = [value.rlike(SHAPES[kind]), span["before"].rlike(ANNOUNCING), alone, varied, F.length(value) > 20, F.lit(fixed)]
    votes = sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(traits)), F.lit(0))
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"), votes.alias("votes"))


def fit_reliability(patterns: list[Row], rounds: int = 50) -> dict[tuple[int, int], float]:
    """The probability that a span of each kind and vote pattern is personal data.

    Each labeler votes yes with one probability on true spans and another on false ones; the rounds
    alternate between judging spans by all labelers and labelers by all spans. Fixed patterns are known to be right.
    """
    belief = {(r["kind"], r["votes"]): 1.0 if r["votes"] >> 5 & 1 else (1 + (r["votes"] & 15).bit_count()) / 6 for r in patterns}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        yes = [[0.9] * 4, [0.3] * 4]  # starting shares, worth one span each
        for r in patterns:
            p = belief[r["kind"], r["votes"]]
            for side, w in enumerate((p * r["n"], (1 - p) * r["n"])):
                mass[side] += w
                for i in range(4):
                    yes[side][i] += w * (r["votes"] >> i & 1)
        for r in patterns:
            if r["votes"] >> 5 & 1:
                continue
            odds = math.log(mass[0] / mass[1])
            for i in range(4):
                true, false = yes[0][i] / mass[0], yes[1][i] / mass[1]
                odds += math.log(true / false) if r["votes"] >> i & 1 else math.log((1 - true) / (1 - false))
            belief[r["kind"], r["votes"]] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def traits_of(kind: int, votes: int) -> list[float]:
    return [1.0, *(float(votes >> i & 1) for i in range(5)), *(float(kind == k) for k in range(len(KINDS)))]


def train_classifier(patterns: list[Row], belief: dict[tuple[int, int], float], steps: int = 500) -> list[float]:
    """Logistic weights over votes, length and kind, fitted to the estimated labels."""
    total = sum(r["n"] for r in patterns) or 1
    weights = [0.0] * len(traits_of(0, 0))
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for r in patterns:
            x = traits_of(r["kind"], r["votes"])
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - belief[r["kind"], r["votes"]]
            for i, v in enumerate(x):
                slope[i] += error * v * r["n"] / total
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``base`` (spans of the fixed patterns) and ``spans`` (those and what the classifier adds).

    Spans are structs ``start, kind, end`` in order, with places in characters, ``end`` exclusive and
    ``kind`` an index into KINDS. A proposed span that overlaps a fixed one is left out. Null and
    empty texts have none; every row gives one row, repeated or not.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(OPEN) | whole.contains(CLOSE)
    clean = docs.select(F.col(key), F.when(marked, F.translate(whole, OPEN + CLOSE, "\ufffd\ufffd")).otherwise(whole).alias("text"))

    def found(patterns: dict[str, str], fixed: bool) -> Column:
        searched = {kind: reduce(or_, [F.col("text").contains(x) for x in NEEDS.get(pattern, [""])]) for kind, pattern in patterns.items()}
        matches = {kind: spans(F.when(searched[kind], F.col("text")).otherwise(""), pattern) for kind, pattern in patterns.items()}
        valid = {kind: F.filter(found, partial(is_valid, kind)) for kind, found in matches.items()}
        return F.array_sort(F.concat(*(F.transform(own, partial(judged, kind, fixed)) for kind, own in valid.items())))

    scanned = stored(clean.select(key, found(FIXED, True).alias("base"), found(PROPOSED, False).alias("proposed")), "spans")
    every = scanned.select(F.explode(F.concat("base", "proposed")).alias("s")).select("s.kind", "s.votes")
    patterns = every.groupBy("kind", "votes").agg(F.count("*").alias("n")).orderBy("kind", "votes").collect()
    weights = train_classifier(patterns, fit_reliability(patterns))

    def wanted(span: Column) -> Column:
        score = F.lit(weights[0])
        for i in range(5):
            score += F.when(F.getbit(span["votes"], F.lit(i)) == 1, weights[1 + i]).otherwise(0.0)
        score += F.element_at(F.array(*map(F.lit, weights[6:])), span["kind"] + 1)
        clash = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return (score > 0) & ~clash

    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    added = F.filter("proposed", wanted)
    return scanned.select(key, F.transform("base", place).alias("base"), F.array_sort(F.transform(F.concat("base", added), place)).alias("spans"))


def spell(spans_: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
