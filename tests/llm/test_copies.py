"""Exact and near copies against brute-force versions."""

import hashlib
import random
import re

import pandas as pd

from tests.llm.odd_rows import WORDS, documents, no_documents, odd_documents

from tidemark.llm.components import connected_components
from tidemark.llm.exact_copies import chunk_ends, find_exact_copies
from tidemark.llm import near_copies
from tidemark.llm.near_copies import find_near_copies


def plain_exact(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    found = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        equal = [rows[i][0] for i, other in enumerate(texts) if other == text]
        found.append((doc_id, min(equal), len(equal), doc_id == min(equal), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found)


def plain_near(rows):
    sets = []
    for _, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    ids = [min(rows[j][0] for j in range(len(rows)) if group[j] == g) for g in group]
    return sorted((doc_id, len(s), least, doc_id == least) for (doc_id, _), s, least in zip(rows, sets, ids, strict=True))


def varied(seed):
    """Texts with exact copies, copies with a few words changed, and a dense group around one text."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.choice([1, 2, 5, 45])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_exact_copies_match_brute_force(spark):
    for docs in (documents(spark, varied(1)), odd_documents(spark)):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(map(tuple, find_exact_copies(docs).collect())) == plain_exact(rows)


def test_identifiers_that_clash_do_not_merge_texts(spark):
    docs = documents(spark, varied(2))
    assert sorted(find_exact_copies(docs, id_digits=1).collect()) == sorted(find_exact_copies(docs).collect())


def test_chunks_follow_the_content():
    rng = random.Random(4)
    text = bytes(rng.randrange(97, 123) for _ in range(60_000))
    plain, shifted = chunk_ends([text, b"new start " + text])
    assert len(set(plain) & {end - 10 for end in shifted}) > len(plain) // 2
    assert chunk_ends([b"", b"a" * 200_000])[1][-1] == 200_000


def test_near_copies_match_brute_force(spark):
    for seed in (5, 6):
        docs = documents(spark, varied(seed))
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(map(tuple, find_near_copies(docs).collect())) == plain_near(rows)


def test_pairs_inside_many_pages_of_one_template(spark):
    template = [f"t{i}" for i in range(168)]
    texts = []
    for page in range(400):
        own = [f"p{page}w{i}" for i in range(32)]
        texts.append(" ".join(template + own))
        if page % 10 == 0:
            texts.append(" ".join(template + own[:8] + [f"q{page}w{i}" for i in range(24)]))
    docs = documents(spark, texts)
    found = sorted(map(tuple, find_near_copies(docs).collect()))
    assert found == plain_near([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(not kept for *_, kept in found) == 40


def test_links_between_blocks_match_pairwise_comparison():
    rng = random.Random(7)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(WORDS) if rng.random() < 0.04 else w for w in base).encode() for _ in range(60)] + [b"", b"one two"]
    full = [s.view("u1").reshape(-1, 8)[:, : near_copies.SHINGLE_BYTES].tobytes() for s in near_copies.shingle_sets(texts)]
    rows = pd.DataFrame({"id": range(len(full)), "outer": [i % 3 == 0 for i in range(len(full))], "shingles": full})
    sets = [{s[i : i + 5] for i in range(0, len(s), 5)} for s in full]
    expected = {
        (min(i, j), max(i, j)) for i in range(0, len(full), 3) for j in range(len(full))
        if j % 3 and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    }
    assert set(near_copies.links_between(rows).itertuples(index=False, name=None)) == expected != set()
    for side in (True, False):
        assert near_copies.links_between(rows[rows["outer"] == side]).empty


def test_values_are_fetched_once_for_each_id(spark):
    rows = spark.createDataFrame([(i, i % 3, i % 2 == 0) for i in range(12)] * 2, "node long, id long, outer boolean")
    values = spark.createDataFrame([(0, "a"), (1, "b"), (3, "d")], "id long, value string")
    found = near_copies._once_per_id(rows, values)
    assert sorted(map(tuple, found.select("node", "id", "outer", "value").collect())) == sorted(map(tuple, rows.join(values, "id").select("node", "id", "outer", "value").collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner") < plan.index("Aggregate [id")


def test_near_copies_of_odd_rows(spark):
    found = {r.doc_id: r for r in find_near_copies(odd_documents(spark)).collect()}
    assert [found[i].n_shingles for i in (0, 1, 2, 5, 8)] == [0, 0, 0, 1, 1]
    assert found[4].component_id == 3 and not found[4].kept
    assert found[7].component_id == 6 and found[0].kept


def test_no_documents_no_rows(spark):
    assert find_exact_copies(no_documents(spark)).count() == find_near_copies(no_documents(spark)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "low long, high long")).collect()))
    assert found == {i: 0 if i < 100 else 100 for link in links for i in link}
