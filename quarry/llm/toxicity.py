"""Toxic documents, also when the telling words are disguised.

Words in leetspeak, spelled out with blanks or stretched by repeated letters are
restored first: each disguised character may stand for several letters, and a
Viterbi search picks the reading that a character model of the whole corpus
finds likeliest.  The restored text is scored by words that labelled toxic
documents use far more than others; their beginnings are compared, which joins
the forms of a word.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps, texts

# Labelled documents that the word list and the score are learned from, at most.
TRAINING_ROWS = 8_000
# A telling word occurs this many times more often in toxic text than in other text ...
LEAST_LIFT = 5.0
# ... and by so much evidence: occurrences times the log of that ratio to what was expected.
LEAST_EVIDENCE = 20.0
THRESHOLD = 0.5
# Characters that make the stem of a word, in any script: endings are not compared.
STEM_CHARACTERS = 6

# Letters that a character may stand for.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il",
}
DISGUISE_COST = 0.5
REPEAT_COST = 2.0
DROP_COST = 8.0
REMEMBERED_WORDS = 100_000

# Keeps letters, those outside ASCII included; all else separates words.
LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c > 127 else 32 for c in range(256))
# Symbols of the character model: 0 for all that is no letter from a to z.
SYMBOLS = np.array([c - 96 if 97 <= c <= 122 else 0 for c in range(256)], np.int16)
SIGNS = r"a-z0-9@$!|"
LEET = re.compile(rf"(?<![{SIGNS}])[a-z]*[0-9@$!|][{SIGNS}]*")
SPELLED = re.compile(rf"(?<![^\W_])(?:[{SIGNS}][ .*_-]){{3,}}[{SIGNS}](?![^\W_])")
STRETCHED = re.compile(r"[a-z]*([a-z])\1\1[a-z]*")


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each pair of letters in all texts (27 x 27 x 27)."""

    def counted(batches):
        total = np.zeros(27**3, np.int64)
        for step in text_steps(batches, "text"):
            symbols = SYMBOLS[np.frombuffer(" ".join(texts(step, "text")).lower().encode(), np.uint8)]
            if len(symbols) > 2:
                total += np.bincount(symbols[:-2] * 729 + symbols[1:-1] * 27 + symbols[2:], minlength=27**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["code", "n"])

    counts = np.zeros(27**3)
    rows = docs.select("text").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row for each three letters at most
        counts[row.code] = row.n
    return counts.reshape(27, 27, 27)


class Restorer:
    """Reads disguised words under a character model."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.5
        self.cost = (-np.log(smoothed / smoothed.sum(axis=2, keepdims=True))).tolist()
        self.known: dict[str, str] = {}

    def read(self, word: str) -> str:
        """The likeliest letters behind a disguised word."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def _search(self, word: str) -> str:
        paths = {(0, 0): (0.0, "")}
        before = ""
        for sign in word:
            letters = DISGUISES.get(sign, sign if "a" <= sign <= "z" else "")
            changed = DISGUISE_COST if sign in DISGUISES else 0.0
            dropped = REPEAT_COST if sign == before else DROP_COST if sign in DISGUISES else None if letters else 0.0
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (first, second), (cost, text) in paths.items():
                if dropped is not None:
                    _keep(following, (first, second), cost + dropped, text)
                for letter in letters:
                    code = ord(letter) - 96
                    _keep(following, (second, code), cost + changed + self.cost[first][second][code], text + letter)
            paths, before = following, sign
        return min((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in paths.items())[1]

    def restored(self, text: str) -> list[str]:
        """The restored words of a lower-case text; words that are not disguised are left out."""
        found = [m.group().rstrip("!|$") for m in LEET.finditer(text)]
        found = [w for w in found if not w.isalpha() and sum(c.isalpha() for c in w) > 1]
        found += [m.group() for m in SPELLED.finditer(text)]
        signs = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if ((signs[2:] == signs[1:-1]) & (signs[1:-1] == signs[:-2]) & (signs[2:] > 96) & (signs[2:] < 123)).any():
            found += [w for w in text.split() if STRETCHED.search(w)]
        return [self.read(w) for w in found]


def _keep(paths: dict, state: tuple[int, int], cost: float, text: str) -> None:
    if state not in paths or cost < paths[state][0]:
        paths[state] = (cost, text)


def stems_of(text: str, restorer: Restorer) -> list[bytes]:
    """Stems of a text's words as written, then of the restored ones."""
    lower = text.lower()
    words = lower.encode().translate(LETTERS).split() + [w.encode() for w in restorer.restored(lower)]
    return [w[:STEM_CHARACTERS] if w.isascii() else w.decode()[:STEM_CHARACTERS].encode() for w in words]


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Telling words with their weights, and how their sum in a text becomes a score."""

    restorer: Restorer
    weights: dict[bytes, float]
    fit: tuple[float, ...] = (0.0, 0.0, 0.0)

    def evidence(self, text: str) -> tuple[int, int]:
        """Rounded sum of the telling words' weights, and the binary digits of the number of words."""
        stems = stems_of(text, self.restorer)
        return round(sum(map(self.weights.get, stems, itertools.repeat(0.0)))), len(stems).bit_length()

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-sum(b * x for b, x in zip(self.fit, _features(*self.evidence(text))))))


def _features(weight: float, size: float) -> tuple[float, float, float]:
    return 1.0, math.log1p(weight), size


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from the documents that ``labels`` (doc_id, toxic) marks.

    The character model is counted over all of ``docs``; words and score come
    from at most ``training_rows`` labelled ones, chosen by a hash of doc_id.
    Labels that are null, or of no document, are ignored.  Without toxic labels
    there are no telling words and every score is low.
    """
    restorer = Restorer(character_counts(docs))
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    # At most training_rows pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def in_context(batches):
        for step in text_steps(batches, "text"):
            rows = set()
            for text, toxic in zip(texts(step, "text"), step.column("toxic").to_pylist()):
                stems = stems_of(text, restorer)
                rows.update(zip(stems, [b"", *stems], [*stems[1:], b""], [toxic] * len(stems)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, [pa.binary()] * 3 + [pa.int32()])],
                names=["word", "before", "after", "toxic"],
            )

    # Copies of a document repeat its words between the same neighbours, which counts once.
    contexts = sample.mapInArrow(in_context, "word binary, before binary, after binary, toxic int").distinct()
    sides = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    total = sides.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    expected = F.col("n") * F.col("all_toxic") / F.col("all_n")
    telling = (
        sides.crossJoin(F.broadcast(total.toDF("all_toxic", "all_n")))  # one row of totals
        .where(F.col("toxic") * F.log(F.col("toxic") / expected) >= LEAST_EVIDENCE)
        .withColumn("lift", F.expr("(toxic + 0.5) / (n - toxic + 0.5) * (all_n - all_toxic + 1) / all_toxic"))
        .where(F.col("lift") >= LEAST_LIFT)
        .select("word", F.log("lift").alias("weight"))
    )
    model = ToxicityModel(restorer, {bytes(r.word): r.weight for r in telling.collect()})

    def with_evidence(batches):
        for step in text_steps(batches, "text"):
            columns = list(zip(*(model.evidence(t) for t in texts(step, "text"))))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), step.column("toxic")], names=["weight", "size", "toxic"]
            )

    table = sample.mapInArrow(with_evidence, "weight long, size long, toxic int").groupBy("weight", "size", "toxic").count()
    return dataclasses.replace(model, fit=_fit([tuple(r) for r in table.collect()]))


def _fit(table: list[tuple[int, int, int, int]]) -> tuple[float, ...]:
    """Logistic regression of the label on evidence and length, by Newton's method.

    A clean text without evidence and a toxic one with much are added, so that
    there is a result for any table.
    """
    rows = [*table, (0, 8, 0, 1), (30, 8, 1, 1)]
    x = np.array([_features(weight, size) for weight, size, _, _ in rows]).T
    toxic, count = np.array([r[2:] for r in rows], float).T
    penalty = np.diag([0.01, 0.01, 1.0])
    beta = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-beta @ x))
        step = np.linalg.solve((x * (count * p * (1 - p))) @ x.T + penalty, x @ (count * (toxic - p)) - penalty @ beta)
        beta += step / max(1.0, np.linalg.norm(step))
    return tuple(beta.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts score like any text without telling words.  Repeated rows stay.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def scored(batches):
        for step in text_steps(batches, "text"):
            scores = [model.score(t) for t in texts(step, "text")]
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(scores, pa.float64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""

    def clean(batches):
        for step in text_steps(batches, "text"):
            yield step.filter(pa.array([model.score(t) < threshold for t in texts(step, "text")], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
