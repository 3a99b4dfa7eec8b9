import hashlib
import random

import pytest

from scorelab.llm.conversations import conversation_hashes, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
BLANK = " \t\n\v\f\r"


def expected(rows):
    """Each conversation by a search over all edits that keeps the least (cost, letters) of every state."""
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            end = text.strip(BLANK)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                          "" if end in ".!?" else "truncated")
            seen.add((role, text))
        known = [t for k, t, *_ in turns if k]
        initials = [r[:1] for _, _, r, _ in turns]
        states = inserted({"": (0, "", ())})
        for (_, _, role, text), fault in zip(turns, faults):
            new = {}
            for state, (cost, audit, lines) in states.items():
                options = [(state, 3, "D", ())]
                if fault not in ("blank", "duplicate"):
                    worse = fault == "truncated"
                    if (role[:1] == "s" and state == "") or (role[:1] == "u" and state != "u") or (role[:1] == "a" and state == "u"):
                        options.append((role[:1], worse, "K", (f"{role}:{text}",)))
                    to = "assistant" if state == "u" else "user"
                    options.append((to[0], 2 + worse, "R", (f"{to}:{text}",)))
                for to, more, letter, line in options:
                    new[to] = min(new.get(to, (1e9,)), (cost + more, audit + letter, lines + line))
            states = inserted(new)
        cost, audit, lines = min(states[s] for s in ("", "a") if s in states)
        count = faults.count
        out[conv] = (max(known) - min(known) + 1 - len(set(known)) if known else 0, count("blank"), count("duplicate"),
                     count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                     cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def inserted(states):
    """The same states, with up to three empty turns more."""
    for _ in range(3):
        for state, (cost, audit, lines) in list(states.items()):
            to = "assistant" if state == "u" else "user"
            states[to[0]] = min(states.get(to[0], (1e9,)), (cost + 2, audit + "I", lines + (f"{to}:",)))
    return states


def made_up_turns(conversations, longest):
    rng = random.Random(6)  # made-up chat turns
    texts = ["Yes.", "No!", "why", "Well \n", "", None, " \t\v", "é?  ", "a.b", "ok."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "unknown"]
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            text = rng.choice(texts) if rng.random() < .5 else f"turn {rng.randint(0, 30)}{rng.choice('.!, ')}"
            role = rng.choice(roles) if rng.random() < .5 else roles[turn % 2]
            rows += [(conv, rng.choice([turn, turn, turn, turn + 5, None]), role, text)] * rng.choice([1, 1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("piece", [1 << 16, 3])
def test_equals_searching_all_edits(spark, piece):
    rows = made_up_turns(300, 12) + [(None, 1, "user", "Who?"), (None, 2, "user", "Me" * 70_000)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    report, repaired = repair_conversations(turns, piece)
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    empty = hashlib.sha256().hexdigest()
    got = {r.conv_id: (*r[1:], hashes.get(r.conv_id, empty)) for r in report.collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and conversation_hashes(repaired).count() == 0
