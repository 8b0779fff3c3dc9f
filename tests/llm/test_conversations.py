"""Conversation repair against a search through all edits."""

import random
import re
from functools import lru_cache

from tidemark.llm.conversations import chain, repair_conversations, shortest_repairs

COLUMNS = "conv_id long, turn long, role string, text string, cost int, place string"


@lru_cache(maxsize=None)
def cheapest(symbols, written=""):
    """(cost, edits) of the best repair, trying every edit of every turn."""
    if not symbols:
        return min(((3 * len(end), "I" * len(end)) for end in ("", "a", "ua") if re.fullmatch("(s?(ua)+)?", written + end)), default=(999, ""))
    (initial, fault), rest = symbols[:2], symbols[2:]
    own = fault not in "bd"
    more = 3 if fault == "t" else 0
    found = []
    for inserted in ("", "u", "a", "ua", "au"):
        before = written + inserted
        options = [("D", 4, before)]
        if own:
            options += [("K", more, before + initial), ("R", 3 + more, before + "u"), ("R", 3 + more, before + "a")]
        for edit, cost, after in options:
            if re.fullmatch("s?(ua)*u?", after):
                # What follows depends only on how the turns written so far end.
                further, edits = cheapest(rest, {"a": "ua", "u": "u", "s": "s", "": ""}[after[-1:]])
                found.append((3 * len(inserted) + cost + further, "I" * len(inserted) + edit + edits))
    return min(found, default=(999, ""))


def test_shortest_repairs_match_a_full_search():
    rng = random.Random(1)
    for size in [0, 1, 1, 2, 2, *range(1, 12)] * 12:
        turns = [rng.choice("uuaasx") + rng.choice("---tbd") for _ in range(size)]
        cut = rng.randrange(1, 5)
        segments = [shortest_repairs("".join(turns[i : i + cut])) for i in range(0, max(size, 1), cut)]
        cost, steps = chain(segments)
        assert (cost, "".join(edits for _, edits in steps)) == cheapest("".join(turns)), turns


def plain_report(rows):
    """blank, duplicate, truncated, illegal, cost and edits of one conversation's turns."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, symbols = set(), ""
    for _, _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
        fault = "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"
        seen.add((role, text))
        symbols += (role[:1] if role[:1] in ("s", "u", "a") else "x") + fault
    initials, faults = symbols[::2], symbols[1::2]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (*[faults.count(f) for f in "bdt"], illegal, *cheapest(symbols))


def test_conversations_match_brute_force(spark):
    rng = random.Random(2)
    # Chat turns made up for this test: repeated, empty and null ones, and one long conversation.
    texts = ["Yes.", "No", "Why? ", "", None, " \n", "Fine!", "Go on "]
    rows = [
        (conv, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts) if rng.random() < 0.5 else f"Word {i}.", 1, "x")
        for conv in range(60) for i in range(300 if conv == 0 else rng.randrange(1, 9))
    ]
    repair = repair_conversations(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", 1, "x")], COLUMNS).repartition(5))
    report = {r.conv_id: r for r in repair.report.collect()}
    assert set(report) == set(range(60))
    turns = {}
    for r in sorted(repair.turns.collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv in range(60):
        own = [(t, r, x) for c, t, r, x, *_ in rows if c == conv]
        found = report[conv]
        assert (found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit) == plain_report(own)
        numbers = {t for t, _, _ in own if t is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        repaired = turns.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        kept = sorted(text for _, text in repaired if text)
        assert len(repaired) == len(found.audit) - found.audit.count("D") and set(kept) <= {x for _, _, x in own}


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], COLUMNS))
    assert repair.report.count() == repair.turns.count() == 0
