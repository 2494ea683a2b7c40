"""Roles by Viterbi against trying all paths, and transcripts in parts against whole ones."""

from itertools import product

import numpy as np

from cinderlake.llm.chat import SHAPE, STATES, RoleModel, last_states, parse_transcripts, train_roles


def random_model(random) -> RoleModel:
    return RoleModel(random.normal(size=STATES), random.normal(size=(STATES, STATES)), [random.normal(size=(STATES, n)) for n in SHAPE])


def test_states_equal_trying_all_paths():
    random = np.random.default_rng(8)
    for _ in range(10):
        model, features = random_model(random), np.stack([random.integers(0, n, 5) for n in SHAPE], axis=1)
        seen = model.seen(features)

        def score(path, model=model, seen=seen):
            return model.first[path[0]] + sum(model.follow[a, b] for a, b in zip(path, path[1:], strict=False)) + sum(seen[i, s] for i, s in enumerate(path))

        best = list(max(product(range(STATES), repeat=5), key=score))
        assert model.states(features) == best
        cuts = [features[:2], features[2:3], features[3:]]
        last = last_states([model.passage(part) for part in cuts])
        assert last == [best[1], best[2], best[4]]
        assert sum((model.states(part, *ends) for part, ends in zip(cuts, zip([None, *last], last, strict=False), strict=True)), []) == best


def test_parts_of_a_transcript_give_the_chat_of_the_whole(spark):
    # Made-up chat: long answers run over several lines, and every second answer has no marker.
    lines = []
    for turn in range(12):
        lines.append((f"User: what about topic {turn}?", "user", True))
        lines.append(("Assistant: " * (turn % 2) + "Well, " + "this matters a great deal " * 6, "assistant", True))
        lines += [("and more besides.", "assistant", False), ("a: int", "assistant", False)]
    text = [line for line, _, _ in lines]
    shape = "lines array<struct<line: string, role: string, opens: boolean>>"
    model = train_roles(spark.createDataFrame([(lines,)] * 5, shape))
    whole = parse_transcripts(spark.createDataFrame([(1, "\n".join(text))], "id long, text string"), model).first()
    assert len(whole.turns) == 24
    for size in (1, 5, 7, 100):
        parts = [(1, i, "\n".join(text[at:at + size])) for i, at in enumerate(range(0, len(text), size))]
        odd = [(1, len(parts), None), (2, 0, "User: hello?"), (None, 0, "User: hello?"), (None, 1, " ")]
        table = spark.createDataFrame(parts + odd, "id long, part int, text string").selectExpr("*", "1 AS last", "'x' AS before")
        found = parse_transcripts(table, model).collect()
        assert len(found) == len(parts) + len(odd)
        mine = sorted((r.part, r.chat) for r in found if r.id == 1 and r.chat)
        assert "\n".join(chat for _, chat in mine) == whole.chat
        assert sum(len(r.turns) - r.goes_on for r in found if r.id == 1) == len(whole.turns)
        assert {r.chat for r in found if r.id != 1} == {"<|user|>\nhello?\n<|end|>", ""}
    assert parse_transcripts(table.limit(0), model).count() == 0
