"""Recover the turns and roles of plain-text transcripts and render them in one chat format.

Each line of a transcript is described by its speaker marker, if it has one, and a few features of
its form. A hidden Markov model, counted from transcripts whose roles are known, says how roles
follow each other and how their lines look; Viterbi's algorithm finds the likeliest roles for all
lines together, so unmarked lines and unknown speaker names fall into place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cinderlake.llm.encoding import rows_of

ROLES = ("system", "user", "assistant")
MARKER = re.compile(r"\s*(?:\*\*|\[|<\|?|#+\s*)?([^\W\d_]{1,20})(?:\*\*|\]|\|?>)?\s*(?::|>|\])\s*(?:\*\*)?\s*")
MARKERS = {"system": "system instructions context", "user": "user human question you q customer",
           "assistant": "assistant ai bot answer a agent model"}
MARKER_ROLE = {name: role for role, (_, names) in enumerate(MARKERS.items(), 1) for name in names.split()}
OTHER_MARKER = len(ROLES) + 1
LENGTHS = (40, 120, 300, 700)
#: marker (none, one per role, another name), number of the length class, question, after an empty line
SHAPE = (len(ROLES) + 2, len(LENGTHS) + 1, 2, 2)
#: A line either opens a turn of a role or goes on with it.
STATES = 2 * len(ROLES)
TURNS = "array<struct<role: string, text: string>>"


def describe(lines: list[str]) -> tuple[np.ndarray, list[str]]:
    """Feature numbers of each line, and its text as the first of a turn: without a known speaker marker."""
    features, texts, after_gap = [], [], 0
    for line in lines:
        found = MARKER.match(line)
        marker = MARKER_ROLE.get(found[1].lower(), OTHER_MARKER) if found else 0
        text = line[found.end():] if found and marker != OTHER_MARKER else line
        features.append((marker, int(np.searchsorted(LENGTHS, len(text))), int(text.rstrip().endswith("?")), after_gap))
        texts.append(text)
        after_gap = int(not line.strip())
    return np.array(features, np.int64).reshape(-1, len(SHAPE)), texts


@dataclass
class RoleModel:
    """Log-probabilities of the first state, of the next state, and of each feature in a state."""

    first: np.ndarray
    follow: np.ndarray
    looks: list[np.ndarray]

    def seen(self, features: np.ndarray) -> np.ndarray:
        """How well each line fits each state."""
        return sum(look[:, features[:, i]] for i, look in enumerate(self.looks)).T

    def states(self, features: np.ndarray, before: int | None = None, last: int | None = None) -> list[int]:
        """The likeliest states of all lines together, given the state before them and that of the last line, if known."""
        if not len(features):
            return []
        first, *rest = self.seen(features)
        score, back = (self.first if before is None else self.follow[before]) + first, []
        for line in rest:
            steps = score[:, None] + self.follow
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + line
        path = [int(score.argmax()) if last is None else last]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def passage(self, features: np.ndarray) -> np.ndarray:
        """Best score of the lines for each state of the last (columns), by what stood before: nothing, or each state (rows)."""
        first, *rest = self.seen(features)
        score = np.vstack([self.first, self.follow]) + first
        for line in rest:
            score = (score[:, :, None] + self.follow).max(axis=1) + line
        return score


def last_states(passages: list[np.ndarray]) -> list[int]:
    """The likeliest state of the last line of each part of one transcript, all parts taken together."""
    score, back = passages[0][0], []
    for passage in passages[1:]:
        steps = score[:, None] + passage[1:]
        back.append(steps.argmax(axis=0))
        score = steps.max(axis=0)
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def train_roles(turns: DataFrame, smoothing: float = 0.5) -> RoleModel:
    """Count the model from lines with known roles.

    ``turns`` has one row per transcript: lines, an array of (line, role, opens) in order, where
    ``opens`` marks the first line of a turn. Lines of other or null roles are left out. Each task
    sends its sums alone, of a fixed size whatever the corpus.
    """
    def count(batches):
        sums: dict[tuple[str, int, int], int] = {}
        for (rows,) in rows_of(batches, "lines"):
            rows = [row for row in rows or () if row["role"] in ROLES and row["line"] is not None]
            features, _ = describe([row["line"] for row in rows])
            before = -1
            for row, feature in zip(rows, features.tolist(), strict=True):
                state = 2 * ROLES.index(row["role"]) + (not row["opens"])
                for key in (("follow", before, state), *((f"look{i}", state, value) for i, value in enumerate(feature))):
                    sums[key] = sums.get(key, 0) + 1
                before = state
        yield pa.RecordBatch.from_pylist([{"kind": k, "a": a, "b": b, "n": n} for (k, a, b), n in sums.items()],
                                         pa.schema([("kind", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]))

    follow = np.full((STATES + 1, STATES), smoothing)
    looks = [np.full((STATES, size), smoothing) for size in SHAPE]
    counted = turns.select("lines").mapInArrow(count, "kind string, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n"))
    for kind, a, b, n in counted.collect():
        (follow if kind == "follow" else looks[int(kind[4:])])[a, b] += n
    logs = [np.log(table / table.sum(axis=1, keepdims=True)) for table in (follow, *looks)]
    for role in range(len(ROLES)):  # a turn goes on only after a line of its own role
        others = [s for s in range(-1, STATES) if s // 2 != role]
        logs[0][others, 2 * role + 1] = -1e9
    return RoleModel(logs[0][-1], logs[0][:-1], logs[1:])


def lines_of(text: str | None) -> list[str]:
    return text.split("\n") if text and text.strip() else []


def join_parts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """id, part, before, last and ends: the states around each part with text of the transcripts that have several parts.

    Each part is first reduced to one small table of scores; only these tables of a transcript meet in one task.
    """
    kind = transcripts.schema["id"].dataType.simpleString()

    def reduce(batches):
        for ident, part, text in rows_of(batches, "id", "part", "text"):
            if lines := lines_of(text):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in (
                    (ident, id_type), (part, pa.int64()), (model.passage(describe(lines)[0]).tobytes(), pa.binary()))], ["id", "part", "scores"])

    def decode(batches):
        for ident, parts in rows_of(batches, "id", "parts"):
            last = last_states([np.frombuffer(part["scores"]).reshape(-1, STATES) for part in parts])
            columns = ([ident] * len(last), [part["part"] for part in parts], [None, *last[:-1]], last, [False] * (len(last) - 1) + [True])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (id_type, pa.int64(), pa.int32(), pa.int32(), pa.bool_()), strict=True)], ["id", "part", "before", "last", "ends"])

    id_type = to_arrow_type(transcripts.schema["id"].dataType)
    several = transcripts.where("part > 0").select("id").distinct()
    scores = transcripts.join(several, "id", "left_semi").select("id", "part", "text").mapInArrow(reduce, f"id {kind}, part long, scores binary")
    gathered = scores.dropDuplicates(["id", "part"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "scores"))).alias("parts"))
    return gathered.mapInArrow(decode, f"id {kind}, part long, before int, last int, ends boolean")


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """The transcript's id, its turns (role, text), and ``chat``, the turns in canonical form.

    ``transcripts`` needs id and text; other columns are ignored, but for ``part``: very long
    transcripts may come as several rows of one id, cut between lines and numbered from 0 in ``part``.
    Roles are then found for all parts together, and the result has ``part`` and ``goes_on``, true
    where a part's first turn continues the last one of the part before. The chats of the parts that
    have text, joined by line breaks in order, are the chat of the whole.

    Null, empty and blank texts have no turns and an empty chat. Repeated rows stay; rows without an
    id are read each for itself. Speaker markers of known roles are removed where they open a turn; a
    line within a turn stays as it is.
    """
    in_parts = "part" in transcripts.columns
    rows = transcripts.select("id", F.col("part").cast("long").alias("part") if in_parts else F.lit(0).cast("long").alias("part"), "text")
    if in_parts:
        rows = rows.join(join_parts(rows, model), ["id", "part"], "left")
    else:
        rows = rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in (("before", "int"), ("last", "int"), ("ends", "boolean"))))

    def parse(batches):
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found, goes_on, chats = [], [], []
            for text, before, last, ends in rows_of([batch], "text", "before", "last", "ends"):
                lines = lines_of(text)
                features, openings = describe(lines)
                states = model.states(features, before, last)
                continued = before is not None and bool(states) and states[0] % 2 == 1
                turns: list[tuple[str, list[str]]] = []
                for state, line, opening in zip(states, lines, openings, strict=True):
                    if not turns or state % 2 == 0:
                        turns.append((ROLES[state // 2], []))
                        line = line if continued and len(turns) == 1 else opening
                    turns[-1][1].append(line)
                texts = ["\n".join(part) for _, part in turns]
                texts = [text if i == 0 and continued else text.lstrip() for i, text in enumerate(texts)]
                texts = [text if i == len(texts) - 1 and ends is False else text.rstrip() for i, text in enumerate(texts)]
                found.append([{"role": role, "text": text} for (role, _), text in zip(turns, texts, strict=True)])
                goes_on.append(continued)
                chats.append(render(found[-1], continued, before is not None, ends is not False))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], pa.array(found, turn), pa.array(goes_on, pa.bool_()),
                                              pa.array(chats, pa.string())], ["id", "part", "turns", "goes_on", "chat"])

    kind = transcripts.schema["id"].dataType.simpleString()
    parsed = rows.mapInArrow(parse, f"id {kind}, part long, turns {TURNS}, goes_on boolean, chat string")
    return parsed if in_parts else parsed.drop("part", "goes_on")


def render(turns: list[dict], continued: bool = False, follows: bool = False, ends: bool = True) -> str:
    """Turns as ``<|role|>``, the text, and ``<|end|>``, each on lines of its own.

    A part that follows another one first closes that one's last turn, unless it continues it, and
    leaves its own last turn open if more parts come.
    """
    if not turns:
        return ""
    chat = "\n<|end|>\n".join(("" if continued and i == 0 else f"<|{turn['role']}|>\n") + turn["text"] for i, turn in enumerate(turns))
    return ("<|end|>\n" if follows and not continued else "") + chat + ("\n<|end|>" if ends else "")
