"""Toxicity, languages and URL verdicts on made-up texts that the models have not seen."""

import gc
import random

import numpy as np
from pyspark.sql import functions as F
from tests.llm.odd_rows import WORDS, documents, no_documents, odd_documents

from tidemark.llm import charlm, languages, toxicity
from tidemark.llm.url_filter import Rule, judge_urls

OTHER = "der alte mann geht heute wieder durch die stadt und kauft brot milch obst für seine familie".split()


def sentences(rng, words, n):
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(8, 60))) for _ in range(n)]


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(1)
    texts = sentences(rng, WORDS, 600)
    toxic = [i % 5 == 0 for i in range(600)]
    # Made-up insults: one stem with changing endings.
    texts = [f"{t} grumblo{rng.choice(['xa', 'ted', 'ning', 'r'])} {t}" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents(spark, texts), labels).filter(toxicity.fold_of() == 2)
    rows = scored.select("doc_id", "toxicity").collect()
    right = sum((r.toxicity >= toxicity.THRESHOLD) == toxic[r.doc_id] for r in rows)
    assert len(rows) > 100 and right >= 0.97 * len(rows)


def test_toxicity_without_examples(spark):
    labels = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    docs = odd_documents(spark)
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
    assert toxicity.score_toxicity(no_documents(spark), labels).count() == 0


def test_languages_and_their_spans(spark):
    rng = random.Random(2)
    pairs = [(t, "en") for t in sentences(rng, WORDS, 60)] + [(t, "de") for t in sentences(rng, OTHER, 60)]
    pairs += [("добрый день друзья мои", "ru")] * 5
    model = languages.fit(spark.createDataFrame(pairs, "text string, lang string"))
    mixed = " ".join(WORDS[:10] + OTHER)
    docs = spark.createDataFrame([(0, mixed), (1, "новый дом"), (2, None), (3, "12 34 !"), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in docs.withColumn("found", model.detect("text")).collect()}
    assert [(s.lang, s.first_word, s.words) for s in found[0].spans] == [("en", 0, 10), ("de", 10, len(OTHER))]
    assert found[0].lang == "de" and found[1].lang == "ru"
    assert [(found[i].lang, found[i].score) for i in (2, 3, 4)] == [("und", 0.0)] * 3


def test_languages_without_examples(spark):
    model = languages.fit(spark.createDataFrame([(None, "en"), ("a", None)], "text string, lang string"))
    assert {r.l for r in odd_documents(spark).select(model.detect("text")["lang"].alias("l")).collect()} == {"und"}


def test_tokens_at_one_place_keep_their_own_scores(monkeypatch):
    monkeypatch.setattr(charlm, "REMEMBERED", 8)
    scores = charlm.TokenScores(1)
    rng = random.Random(3)
    for _ in range(20):
        tokens = ["x" * rng.randrange(1, 60) for _ in range(40)]
        found = scores.look_up(tokens, lambda words: np.array([[len(w)] for w in words], np.float32))
        assert found[:, 0].tolist() == [len(t) for t in tokens]
    assert len(scores.values) == 8


def test_workers_forget_scores_with_their_model(spark):
    model = languages.fit(spark.createDataFrame([("the old house", "en"), ("das alte haus", "de")], "text string, lang string"))
    docs = documents(spark, ["the house", "das haus"] * 50).repartition(8)
    assert docs.select(model.detect("text")["lang"].alias("l")).distinct().count() == 2

    def kept(batches):
        for batch in batches:
            held = sum(isinstance(x, charlm.TokenScores) for x in gc.get_objects())
            yield batch[["doc_id"]].assign(held=held)

    assert {r.held for r in docs.mapInPandas(kept, "doc_id long, held int").collect()} == {0}


def test_url_rules_and_verdicts(spark):
    urls = [f"https://news{i % 7}.example.net/en/{i}" for i in range(60)] + [f"http://win{i % 7}.bets.net/fr/{i}" for i in range(60)]
    urls += ["HTTP://A.Example.NET/en/x?y", "http://x.net", "http://bets5.win.info/fr/9", "https://news3.example.info/en/4", None, "no url", "http:///"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, row string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert found[120][1:5] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[0].verdict == "allow" and found[60][3:5] == ("net/", "block")
    assert found[121].path == "" and found[121].rule is None
    assert (found[122].verdict, found[123].verdict) == ("block", "allow")
    assert [found[i][1:5] for i in (124, 125)] == [("", "", None, "allow")] * 2
    assert judge_urls(pages.filter(F.lit(False))).count() == 0


def test_urls_that_differ_after_the_path_are_judged_apart(spark):
    rules = [Rule("good.example", "/", "allow"), Rule("bad.example", "/", "block")]
    urls = [f"http://good.example/view?article=history{i}" for i in range(60)] + [f"http://bad.example/view?casino=jackpot{i}" for i in range(60)]
    urls += ["http://other.test/view?article=history", "http://other.test/view?casino=jackpot"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (verdicts[120], verdicts[121]) == ("allow", "block")
