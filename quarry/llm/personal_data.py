"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

What passes a strict rule is always reported.  Looser generators also propose
whatever resembles an address or a number, and the parts of numbers that stand
next to each other, which the strict rules take for one.  Boosted trees learn
from all documents which formats and surroundings go with a passed rule, and
proposals that score like those, such as a card number with a typing error, are
added; of overlapping ones the best.
"""

from __future__ import annotations

import itertools

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.llm.spans import find_all, of_kind

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Of the proposals that are added, so many must have passed a strict rule in documents not learned from.
LEAST_PRECISION = 0.9

# A match starts where its run of characters does, or where the match before it ended;
# possessive repeats (++) keep long runs from being searched again from each of their characters.
STRICT = {
    EMAIL: (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    IP: (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    CARD: (r"[0-9](?:[\x20-]?[0-9])++", None),
    PHONE: (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

LOOSE_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+"
LOOSE_NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
# A group of digits in a loose number, with what separates it from the next one.
DIGIT_GROUP = r"[+(]?[0-9]++(?:[\x20)./-]|\((?![0-9]))*+"
# Digits of a part of a loose number: from the least that such a number has to one more than a card number.
PART_DIGITS = (7, 20)
CUES = r"(?i)(?:phone|tel|call|mobile|fax|contact|mail|card|visa|account|host|server|ip)\W{0,3}$"
CONTEXT_CHARS = 16

# Features of a proposal and the number of values of each: their product bounds the table learned from.
FEATURES = {"generator": 2, "digits": 21, "lead": 3, "marks": 16, "groups": 8, "cue": 2, "touching": 2}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


VALID = {
    EMAIL: lambda found: F.lit(True),
    IP: lambda found: found.rlike(IP_PARTS),
    CARD: lambda found: F.when(F.length(_digits(found)).between(16, 19), _luhn(_digits(found))).otherwise(False),
    PHONE: lambda found: F.length(_digits(found)).between(8, 15),
}


def _strict(text: Column, kind: int) -> Column:
    pattern, within = STRICT[kind]
    return of_kind(F.filter(find_all(text, pattern, within), lambda place: VALID[kind](place["found"])), kind)


def validated_spans(text: Column) -> Column:
    """What passes a strict rule: array of (kind, start, end), by kind and start."""
    return F.concat(*[_strict(text, kind) for kind in STRICT])


def _parts(run: Column) -> Column:
    """The loose number itself and every sequence of its digit groups that is as long as a number: (start, end, found)."""
    least, most = PART_DIGITS

    def beginning(groups: Column) -> Column:
        """Parts that begin with the first of the groups; those as long as a card number, with its first digit."""
        start = run["start"] + groups[0]["start"]
        joined = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda n: F.regexp_replace(
            F.array_join(F.transform(F.slice(groups, 1, n), lambda g: g["found"]), ""), "[^0-9]+$", ""
        ))
        sized = F.filter(joined, lambda found: F.length(_digits(found)).between(least, most))
        return F.transform(sized, lambda found: F.struct(
            (start + F.when((F.length(_digits(found)) > 15) & found.rlike("^[+(]"), 1).otherwise(0)).alias("start"),
            (start + F.length(found)).alias("end"),
            F.when(F.length(_digits(found)) > 15, F.regexp_replace(found, "^[+(]", "")).otherwise(found).alias("found"),
        ))

    # As the only element of an array, the groups are found once and not again for each part.
    groups = F.array(find_all(run["found"], DIGIT_GROUP))
    parts = F.flatten(F.flatten(F.transform(groups, lambda all_groups: F.transform(
        all_groups, lambda _, i: beginning(F.slice(all_groups, i + 1, most))
    ))))
    return F.when(F.length(_digits(run["found"])) > most, F.array_append(parts, run)).otherwise(parts)


def _passes(found: Column) -> Column:
    """Whether a number would pass a strict rule if it stood alone."""

    def alone(kind: int) -> Column:
        return found.rlike(f"^(?:{STRICT[kind][0]})$") & VALID[kind](found)

    return F.when(F.length(_digits(found)) > 15, alone(CARD)).otherwise(alone(PHONE))


def _proposals(text: Column) -> Column:
    """Loose matches with their features, and whether they would pass alone, as one number."""

    def described(generator: int):
        def describe(place: Column) -> Column:
            found = place["found"]
            before = F.substring(text, F.greatest(place["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(place["start"], F.lit(CONTEXT_CHARS)))
            around = F.concat(F.right(before, F.lit(1)), F.lit(" "), F.substring(text, place["end"] + 1, F.lit(1)))
            marks = [F.when(F.contains(found, F.lit(mark)), 1 << i).otherwise(0) for i, mark in enumerate(" .-(")]
            values = {
                "generator": F.lit(generator),
                "digits": F.least(F.length(_digits(found)), F.lit(20)),
                "lead": F.when(found.startswith("+"), 1).when(found.startswith("("), 2).otherwise(0),
                "marks": marks[0] + marks[1] + marks[2] + marks[3],
                "groups": F.least(F.size(F.split(found, "[^0-9]+")), F.lit(7)),
                "cue": before.rlike(CUES).cast("int"),
                "touching": around.rlike("[A-Za-z0-9]").cast("int"),
            }
            code = F.lit(0)
            for name, size in FEATURES.items():
                code = code * size + values[name]
            # The strict rule sees every address, as nothing merges two of them.
            code = code * 2 + (F.lit(0) if generator == 0 else _passes(found).cast("int"))
            number = F.when(values["digits"] > 15, CARD).otherwise(PHONE)
            kind = F.lit(EMAIL) if generator == 0 else number
            return F.struct(kind.alias("kind"), place["start"].alias("start"), place["end"].alias("end"), code.alias("code"))

        return describe

    numbers = F.flatten(F.transform(find_all(text, LOOSE_NUMBER), _parts))
    return F.concat(F.transform(find_all(text, LOOSE_EMAIL), described(0)), F.transform(numbers, described(1)))


def _same_place(a: Column, b: Column) -> Column:
    return (a["start"] == b["start"]) & (a["end"] == b["end"])


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _feature_vector(code: Column) -> Column:
    values, below = [], 2
    for size in reversed(FEATURES.values()):
        values.append((F.floor(code / below) % size).cast("double"))
        below *= size
    return array_to_vector(F.array(*values))


def _lowest_score(rows: list[Row]) -> float | None:
    """The lowest score above which enough proposals had passed; those with equal scores are taken together."""
    passed = proposals = 0.0
    threshold = None
    for score, equal in itertools.groupby(sorted(rows, key=lambda r: -r.score), key=lambda r: r.score):
        for r in equal:
            passed, proposals = passed + r.n * r.label, proposals + r.n
        if passed >= LEAST_PRECISION * proposals:
            threshold = score
    return threshold


def selected_codes(proposed: DataFrame) -> list[int]:
    """Codes whose proposals are added, the best first.

    Trees are boosted on the table of codes of half of the documents.  On the
    other half, the threshold of each generator is the lowest score above which
    enough proposals had passed a strict rule.  Numbers that would pass alone
    have a threshold of their own, from the others that would.  Those of them
    that no strict match touches were merged with a neighbour: they tell nothing
    about their format, and are only scored.
    """
    p = F.col("p")
    label = F.when(F.exists("validated", lambda v: _same_place(v, p)), 1).when(
        (p["code"] % 2 == 0) | F.exists("validated", lambda v: _overlap(v, p)), 0
    )
    table = (
        proposed.select("half", "validated", F.explode("proposals").alias("p"))
        .select("half", F.col("p.code").alias("code"), label.alias("label"))
        .groupBy("half", "code", "label").agg(F.count("*").cast("double").alias("n"))
        .select("half", "code", "label", "n", _feature_vector(F.col("code")).alias("features"))
        .coalesce(1)  # no more rows than combinations of features
        .persist()
    )
    try:
        learned = table.where("half = 0 and label is not null")
        if learned.select("label").distinct().count() < 2:
            return []
        model = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=7).fit(learned)
        scored = model.transform(table).select("half", "code", "label", "n", vector_to_array("probability")[1].alias("score"))
        rows = scored.collect()  # at most ten rows for each combination of features
    finally:
        table.unpersist()
    combinations = 2
    for size in list(FEATURES.values())[1:]:
        combinations *= size
    chosen = {}
    for generator in range(FEATURES["generator"]):
        own = [r for r in rows if r.code // combinations == generator]
        tested = [r for r in own if r.half == 1 and r.label is not None]
        for passes, among in ((0, tested), (1, [r for r in tested if r.code % 2])):
            threshold = _lowest_score(among)
            if threshold is not None:
                chosen |= {r.code: (-passes, -r.score, r.code) for r in own if r.code % 2 == passes and r.score >= threshold}
    return sorted(chosen, key=chosen.get)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for every
    row, doc_id, ``validated`` (what passes a strict rule) and ``spans`` (with
    the added proposals that overlap none of those): arrays of (kind, start,
    end) in code points, by kind and start, with kinds numbered as in ``KINDS``.
    Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    proposed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", validated_spans(F.col("text")).alias("validated"), _proposals(F.col("text")).alias("proposals"),
        F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"),
    )
    codes = F.array(*map(F.lit, selected_codes(proposed))).cast("array<int>")

    ranked = F.transform("proposals", lambda p: F.struct(
        F.array_position(codes, p["code"]).alias("rank"), p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind")
    ))
    candidates = F.filter(ranked, lambda p: (p["rank"] > 0) & ~F.exists("validated", lambda v: _overlap(v, p)))

    def add(taken: Column, p: Column) -> Column:
        rivals = F.exists(taken, lambda t: _overlap(t, p) & ((t["kind"] == EMAIL) == (p["kind"] == EMAIL)))
        place = F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))
        return F.when(rivals, taken).otherwise(F.array_append(taken, place))

    more = F.aggregate(F.array_sort(candidates), F.array().cast("array<struct<kind:int,start:int,end:int>>"), add)
    return proposed.select("doc_id", "validated", F.array_sort(F.concat("validated", more)).alias("spans"))
