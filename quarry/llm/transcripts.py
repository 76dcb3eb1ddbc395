"""Chat transcripts as turns: who speaks in each line, and one canonical layout.

Transcripts mark speakers in many ways, and often not at all.  A hidden Markov
model sees the features of each line (a speaker's name in front, length, a
question, a blank line before it) and recovers the likeliest sequence of roles by
the Viterbi algorithm.
"""

from __future__ import annotations

import dataclasses
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps, texts

ROLES = ("system", "user", "assistant")
# For each role a state for a turn's first line and one for its further lines.
STATES = 2 * len(ROLES)
# Names in front of a line, as transcripts write them.
NAMES = {
    "system": 1, "instructions": 1, "context": 1,
    "user": 2, "human": 2, "question": 2, "q": 2, "you": 2, "customer": 2, "prompt": 2,
    "assistant": 3, "ai": 3, "bot": 3, "answer": 3, "a": 3, "agent": 3, "model": 3,
}
MARKER = re.compile(r"\s*[\[(*#<|]*\s*([A-Za-z]{1,12})\s*[\])*|>]*\s*(?::|>|(?<=[\])*>]))\s*[*]*\s*")
FEATURES = 5 * 4 * 2 * 2


def _marker(line: str) -> tuple[int, int]:
    """The role that a name in front of the line stands for (0: none, 4: another name), and where the text begins."""
    found = MARKER.match(line)
    if not found:
        return 0, 0
    name = NAMES.get(found[1].lower(), 4)
    return name, found.end() if name < 4 else 0


def observe(lines: list[str]) -> list[int]:
    """The features of each line as one number."""
    codes, blank = [], True
    for line in lines:
        size = len(line)
        codes.append(((_marker(line)[0] * 4 + (size > 40) + (size > 120) + (size > 300)) * 2 + line.rstrip().endswith("?")) * 2 + blank)
        blank = not line.strip()
    return codes


@dataclasses.dataclass(frozen=True)
class TranscriptModel:
    """Negative logarithms of the probabilities of first states, of following ones, and of features."""

    first: np.ndarray
    following: np.ndarray
    seen: np.ndarray

    def states(self, codes: list[int]) -> list[int]:
        """The likeliest states behind a sequence of features."""
        cost, back = self.first + self.seen[:, codes[0]], []
        for code in codes[1:]:
            ways = cost[:, None] + self.following
            back.append(ways.argmin(axis=0))
            cost = ways.min(axis=0) + self.seen[:, code]
        path = [int(cost.argmin())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]

    def turns(self, text: str) -> list[dict[str, str]]:
        lines = text.split("\n")
        if not text.strip():
            return []
        found: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(observe(lines))):
            role = ROLES[state // 2]
            if state % 2 == 0 or not found:
                found.append((role, [line[_marker(line)[1] :]]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(own).strip()} for role, own in found]


def learn(examples: DataFrame) -> TranscriptModel:
    """Counts states over transcripts with known speakers.

    Takes ``text`` and ``speakers``: for each line the role that begins to speak
    in it, or null where the last one goes on.  Other columns, null rows and rows
    whose numbers of lines and speakers differ are ignored.
    """

    def counted(batches):
        total = np.zeros((STATES + 1, STATES + FEATURES), np.int64)
        for step in text_steps(batches, "text"):
            for text, speakers in zip(texts(step, "text"), step.column("speakers").to_pylist()):
                lines = text.split("\n")
                if not speakers or len(speakers) != len(lines):
                    continue
                state = before = STATES
                for speaker, code in zip(speakers, observe(lines)):
                    if speaker in ROLES:
                        state = 2 * ROLES.index(speaker)
                    elif state < STATES:
                        state |= 1
                    else:
                        continue
                    total[before, state] += 1
                    total[state, STATES + code] += 1
                    before = state
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "n"])

    table = np.zeros((STATES + 1) * (STATES + FEATURES))
    counts = examples.select("text", "speakers").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for r in counts.collect():  # at most one row for each cell of the table
        table[r.cell] = r.n
    table = table.reshape(STATES + 1, -1)

    def cost(n: np.ndarray, even: float = 0.0) -> np.ndarray:
        """From counts; a share of ``even`` is spread evenly."""
        share = (n + 0.1) / (n + 0.1).sum(axis=-1, keepdims=True)
        return -np.log((1 - even) * share + even / n.shape[-1])

    # Names and shapes of lines count as independent, so that each is known from all lines.
    # An unusual shape must not outweigh a name.
    seen = table[:STATES, STATES:].reshape(STATES, 5, -1)
    features = cost(seen.sum(axis=2))[:, :, None] + cost(seen.sum(axis=1), 0.1)[:, None, :]
    return TranscriptModel(cost(table[STATES, :STATES]), cost(table[:STATES, :STATES]), features.reshape(STATES, -1))


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Adds to every transcript its ``turns`` (role, text) and ``rendered``, the turns in the canonical layout.

    Takes a ``text`` column and any others; columns named ``turns`` or
    ``rendered`` are replaced.  Null, empty and blank texts have no turns.
    Names in front of a turn are left out of its text.
    """
    kept = transcripts.drop("turns", "rendered")
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parsed(batches):
        for step in text_steps(batches, "text"):
            turns = [model.turns(t) for t in texts(step, "text")]
            yield pa.RecordBatch.from_arrays([*step.columns, pa.array(turns, kind)], names=[*step.schema.names, "turns"])

    turns_type = T.DataType.fromDDL("array<struct<role:string,text:string>>")
    schema = T.StructType([*kept.schema.fields, T.StructField("turns", turns_type)])
    layout = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    return kept.mapInArrow(parsed, schema).withColumn("rendered", F.array_join(layout, ""))
