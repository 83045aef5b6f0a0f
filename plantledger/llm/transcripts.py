"""Chat transcripts as plain text, parsed into turns by a hidden Markov model and written in one canonical form.

The hidden state of a line is who speaks and whether a turn begins there.  What
can be seen is a speaker marker (``User:``, ``### Assistant``, ``<bot>``), how
long the line is and how it starts and ends.  The most likely sequence of states
gives turns a role even where their marker is missing or a line only looks like
one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by in markers.
SPEAKERS = {"system": ("system", "instructions", "context"), "user": ("user", "human", "customer", "question", "q", "you"),
            "assistant": ("assistant", "bot", "ai", "model", "answer", "agent", "a")}
_HINT = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"\s*(?:[#*\[<|]+\s*([A-Za-z]{1,20})\s*(?:[*\]>|:]+|$)|([A-Za-z]{1,20})\s*[:>])\s*")
#: Values of each feature: marker (none, a role's, another name's), length, ending, beginning.
_SIZES = (len(ROLES) + 2, 12, 3, 3)


def _marker(line: str) -> tuple[int, int]:
    """The marker feature of a line and where the text after the marker starts."""
    found = _MARKER.match(line)
    if not found:
        return 0, 0
    hint = _HINT.get((found[1] or found[2]).lower())
    return (len(ROLES) + 1, 0) if hint is None else (hint + 1, found.end())


def line_features(line: str) -> tuple[int, ...]:
    marker, at = _marker(line)
    text = line[at:].strip()
    ending = 0 if not text else 1 if text[-1] == "?" else 2
    beginning = 0 if not text else 1 if text[0].isupper() else 2
    return marker, min(11, len(text).bit_length()), ending, beginning


class RoleModel:
    """Log-probabilities of the first state, of each next state, and of each feature in a state.

    State ``2 * role`` is the first line of a turn, ``2 * role + 1`` any other.
    """

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        states = 2 * len(ROLES)
        table = {"first": np.full((1, states), 0.1), "next": np.full((states, states), 0.01)}
        table |= {f"feature{k}": np.full((states, n), 0.1) for k, n in enumerate(_SIZES)}
        for (name, row, column), n in counts.items():
            table[name][row, column] += n
        for other in range(len(ROLES)):  # a turn's later lines follow a line of the same turn
            later = 2 * other + 1
            table["first"][0, later] = 0
            table["next"][[s for s in range(states) if s // 2 != other], later] = 0
        with np.errstate(divide="ignore"):
            logs = {name: np.log(t / t.sum(axis=1, keepdims=True)) for name, t in table.items()}
        self.first, self.next = logs["first"][0], logs["next"]
        self.features = [logs[f"feature{k}"] for k in range(len(_SIZES))]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of ``lines``, by Viterbi's algorithm."""
        best, back = self.first, []
        for k, line in enumerate(lines):
            if k:
                reach = best[:, None] + self.next
                back.append(reach.argmax(axis=0))
                best = reach.max(axis=0)
            best = best + sum(f[:, v] for f, v in zip(self.features, line_features(line), strict=True))
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """``role`` and ``text`` of each turn, without markers; none for a NULL or blank transcript."""
        if not (transcript or "").strip():
            return []
        lines, turns = transcript.strip().splitlines(), []
        for line, state in zip(lines, self.states(lines), strict=True):
            if state % 2 == 0:
                turns.append({"role": ROLES[state // 2], "text": line[_marker(line)[1]:]})
            else:
                turns[-1]["text"] += "\n" + line
        return [t | {"text": t["text"].strip()} for t in turns]


def fit_roles(labelled: DataFrame, turns_col: str = "turns") -> RoleModel:
    """A model of transcripts whose turns are known: an array of ``role`` and ``text``, markers included.

    Turns of roles other than :data:`ROLES` and empty transcripts are left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for turns in batch.column(0).to_pylist():
                before = None
                for turn in turns or []:
                    if turn["role"] not in ROLES:
                        continue
                    for k, line in enumerate((turn["text"] or "").strip().splitlines() or [""]):
                        state = 2 * ROLES.index(turn["role"]) + (k > 0)
                        counts["first" if before is None else "next", before or 0, state] += 1
                        counts.update((f"feature{i}", state, v) for i, v in enumerate(line_features(line)))
                        before = state
        names, rows, columns = zip(*counts, strict=True) if counts else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(rows, pa.int64()), pa.array(columns, pa.int64()),
                                          pa.array(counts.values(), pa.int64())], ["name", "row", "column", "n"])

    counted = (labelled.select(turns_col).mapInArrow(work, "name string, row long, column long, n long")
               .groupBy("name", "row", "column").agg(F.sum("n").alias("n")))
    return RoleModel({(r["name"], r["row"], r["column"]): r["n"] for r in counted.collect()})


def canonical_chats(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """``id, turns, chat``: the turns of every transcript, and all in one text with a ``<|role|>`` line before each."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [shared.value.turns(text.as_py()) for text in batch.column(1)]
            chats = ["".join(f"<|{t['role']}|>\n{t['text']}\n" for t in turns) for turns in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(chats, pa.string())], ["id", "turns", "chat"])

    return transcripts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        work, "id long, turns array<struct<role: string, text: string>>, chat string")
