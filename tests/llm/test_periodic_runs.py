"""Periodic runs against a word-by-word search."""

import random

from tests.llm.odd_rows import documents, no_documents, odd_documents

from tidemark.llm.periodic_runs import periodic_runs


def plain_runs(words):
    """(start, length, period), trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(seed):
    """Texts of few different words with runs in runs, runs that overlap, and long periods."""
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("ab" if rng.random() < 0.4 else "abcdefghijklmnop") for _ in range(rng.choice([1, 3, 8, 9, 17, 40, 130]))]
            if rng.random() < 0.5:
                part[len(part) // 2 : len(part) // 2] = [rng.choice("xyz")] * rng.randrange(60)
            whole = part * rng.randrange(1, 7)
            words += whole[: len(whole) - rng.randrange(len(part))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    short = ["a"]
    while len(short) < 700:  # A Fibonacci word has as many runs as a text can have, nearly.
        texts.append(" ".join(short))
        short = [c for w in short for c in ("ab" if w == "a" else "a")]
    return texts


def check(docs):
    for row in periodic_runs(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = (row.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs, row.text
        assert row.n_words == len(words)
        assert row.collapsed == collapsed([w.decode() for w in words], runs)


def test_runs_match_a_word_by_word_search(spark):
    check(documents(spark, repeating(1)))
    check(documents(spark, repeating(2)))


def test_runs_of_odd_rows(spark):
    docs = odd_documents(spark)
    check(docs)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    words = found[3].n_words
    assert [tuple(r) for r in found[3].runs] == [(0, words, words // 3000)]
    assert not found[0].runs and found[0].collapsed == ""
    assert periodic_runs(docs).count() == docs.count()


def test_no_documents_no_runs(spark):
    assert periodic_runs(no_documents(spark)).count() == 0
