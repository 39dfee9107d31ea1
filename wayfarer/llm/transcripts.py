"""Roles and turns of plain-text transcripts, recovered by a hidden Markov model."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROLES = ("system", "user", "assistant")
# A line either starts a turn of a role or goes on with it.
STATES = [(role, starts) for role in ROLES for starts in (True, False)]

# Names that speakers go by.
SPEAKERS = {
    "system": "system instructions context prompt",
    "user": "user human customer question q you me client visitor",
    "assistant": "assistant ai bot agent answer a model support helper",
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names.split()}
_MARKER = re.compile(r"\s*(?:[*<\[|#]{1,3}\s*)?([^\W\d_]{1,16})\s*(?:[*>\]|]{1,3}\s*:?|:\**|\s-)(?:\s+|$)")

# The features of a line and how many values each has.
FEATURES = {"marker": 5, "length": 4, "question": 2, "first": 2}


def split_marker(line: str) -> tuple[int, str]:
    """What speaker a line names at its start, and the line without that name.

    0 to 2: the role in ROLES; 3: another single word set off like a name; 4: none.
    """
    found = _MARKER.match(line)
    if not found:
        return 4, line
    role = _ROLE_OF.get(found[1].lower())
    return (3, line) if role is None else (ROLES.index(role), line[found.end() :])


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line with the value of each feature."""
    rows = [
        (split_marker(line)[0], min(len(line) // 80, 3), line.rstrip().endswith("?"), i == 0)
        for i, line in enumerate(lines)
    ]
    return np.array(rows, dtype=np.int64).reshape(-1, len(FEATURES))


@dataclass
class RoleModel:
    """Log-probabilities: of the first state, of each next state, and of features by state."""

    first: np.ndarray
    step: np.ndarray
    seen: list[np.ndarray]

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most probable states of the lines (Viterbi)."""
        features = line_features(lines)
        scores = sum(table[:, features[:, i]] for i, table in enumerate(self.seen)).T
        best, back = self.first + scores[0], np.zeros(scores.shape, np.int8)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.step
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[i]
        state, path = int(best.argmax()), []
        for i in range(len(lines) - 1, -1, -1):
            path.append(STATES[state])
            state = back[i][state]
        return path[::-1]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Fit the model by counting over all labelled transcripts.

    `labelled` has `text`, and for each of its lines the role in `roles` and
    whether it starts a turn in `starts`.  Only counts per state reach the driver.
    Every count starts at one, so nothing is impossible; transcripts whose arrays
    do not match their lines are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, roles, starts in zip(*(batch[name].to_pylist() for name in ("text", "roles", "starts"))):
                lines = (text or "").split("\n")
                if not roles or not starts or not len(lines) == len(roles) == len(starts):
                    continue
                states = [STATES.index((role, start)) for role, start in zip(roles, starts) if role in ROLES]
                if len(states) < len(lines):
                    continue
                counts["start", 0, states[0]] += 1
                counts.update(("step", a, b) for a, b in zip(states, states[1:]))
                for state, row in zip(states, line_features(lines)):
                    counts.update((name, state, int(value)) for name, value in zip(FEATURES, row))
            columns = [*zip(*counts)] if counts else [[]] * 3
            types = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types)), pa.array(list(counts.values()), pa.int64())],
                ["kind", "state", "value", "n"],
            )

    found = labelled.select("text", "roles", "starts").mapInArrow(count, "kind string, state long, value long, n long")
    tables = {name: np.ones((len(STATES), values)) for name, values in FEATURES.items()}
    tables |= {"start": np.ones((1, len(STATES))), "step": np.ones((len(STATES), len(STATES)))}
    for row in found.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).collect():
        tables[row.kind][row.state, row.value] += row.n
    logs = {name: np.log(table / table.sum(axis=1, keepdims=True)) for name, table in tables.items()}
    return RoleModel(logs["start"][0], logs["step"], [logs[name] for name in FEATURES])


def read_turns(text: str | None, model: RoleModel) -> list[dict[str, str]]:
    """The turns of a transcript; none for null or white space."""
    if not (text or "").strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, (role, starts) in zip(lines, model.decode(lines)):
        if starts or not turns or turns[-1][0] != role:
            turns.append((role, [split_marker(line)[1]]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(body).strip()} for role, body in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in one canonical form: the role in a tag, the text, and an end tag."""
    return "".join(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n" for turn in turns)


def format_chats(transcripts: DataFrame, model: RoleModel, text_col: str = "text") -> DataFrame:
    """Add to each transcript its `turns` (role, text) and its `chat`, the turns rendered.

    Each transcript is read alone.  A null or empty one has no turns and an empty
    chat.  Columns of `transcripts` named turns or chat are replaced.
    """
    kept = [name for name in transcripts.columns if name not in ("turns", "chat")]
    rows = transcripts.select(*kept, F.col(text_col).alias("_transcript"))
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [read_turns(text, model) for text in batch["_transcript"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(turns, turn_type), pa.array(map(render, turns), pa.string())],
                [*kept, "turns", "chat"],
            )

    added = StructType.fromDDL("turns array<struct<role: string, text: string>>, chat string")
    schema = StructType([*transcripts.select(*kept).schema, *added])
    return rows.mapInArrow(read, schema)
