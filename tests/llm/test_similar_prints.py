"""SimHash components against brute-force versions."""

import random
import re

import numpy as np
import xxhash

from tests.llm.odd_rows import WORDS, documents, no_documents, odd_documents

from tidemark.llm.components import connected_components
from tidemark.llm.similar_prints import find_similar_prints, print_links


def plain_print(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Per place, the first place that it is linked with."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["", "One two", "one  two", None]
    for _ in range(40):
        base = [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(rng.choice([2, 5, 60, 400]))]
        for _ in range(rng.randrange(1, 6)):
            words = list(base)
            words[rng.randrange(len(words))] = rng.choice(["Changed", "changed"])
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    prints = [plain_print(t) for t in texts]
    expected = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_components(prints), strict=True))]
    assert sorted(map(tuple, find_similar_prints(docs).collect())) == expected
    assert len({g for _, _, g in expected}) < len(set(prints))


def test_links_of_dense_and_of_random_prints(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1, 1 << 63}
    for centre in centres:
        for _ in range(rng.choice([3, 150])):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(9))}))
    ordered = sorted(prints)
    signed = np.array(ordered, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    group = plain_components(ordered)
    # Few or many blocks that must agree, and groups that are cut into parts.
    for usual, large in ((16, 1 << 13), (1 << 40, 40), (0, 1 << 13)):
        found = dict(map(tuple, connected_components(print_links(rows, usual, large)).distinct().collect()))
        classes = {}
        for place, p in enumerate(signed):
            classes.setdefault(group[place], set()).add(found.get(p, p))
        assert all(len(c) == 1 for c in classes.values())
        assert len(set().union(*classes.values())) == len(classes)


def test_prints_of_odd_rows(spark):
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in find_similar_prints(odd_documents(spark)).collect()]
    assert found.count((0, "0" * 16, 0)) == found.count((1, "0" * 16, 0)) == 2
    assert len(found) == 11
    assert find_similar_prints(no_documents(spark)).count() == 0
