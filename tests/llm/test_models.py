"""Language identification, toxicity and url rules on made-up rows: held-out accuracy and odd input."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hrspan.llm.language_id import _shares, fit_languages, predict_language
from hrspan.llm.toxicity import LOOKS_LIKE, Reader, character_model, fit_toxicity, score_toxicity
from hrspan.llm.url_rules import judge_urls, mine_rules
from hrspan.llm.words import slices

SYLLABLES = {"aa": "the and ing er on", "bb": "der die ung ich en", "cc": "qué ción los ñ es"}
# Stand-ins for offensive words, made up for these tests.
RUDE = ["blorgit", "snarfle", "quindox"]


def text(draw, lang, n=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_rows(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, lang), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 > 0"))
    held = predict_language(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r["row"]["lang"] == r["lang_pred"] for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in held)


def test_language_equals_plain_naive_bayes(spark):
    """Predictions agree with naive Bayes over unhashed n-grams of characters."""
    draw = random.Random(5)
    chinese = "的一是不了人我在有他这中大来上"
    kinds = {**{lang: lambda lang=lang: text(draw, lang, 15) for lang in SYLLABLES}, "zh": lambda: "".join(draw.choices(chinese, k=30))}
    rows = [(i, kinds[lang](), lang) for i, lang in enumerate(draw.choices(list(kinds), k=200))]
    grams = lambda t: Counter(t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1))
    counts = {lang: sum((grams(t) for i, t, own in rows if own == lang and i % 2), Counter()) for lang in kinds}
    score = lambda t, lang: sum(k * math.log((counts[lang][g] + 0.5) / (counts[lang].total() + 0.5 * 2**15)) for g, k in grams(t).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["row"]["doc_id"]: r["lang_pred"] for r in predict_language(docs, fit_languages(docs.where("doc_id % 2 = 1"))).collect()}
    assert got == {i: max(kinds, key=lambda lang: score(t, lang)) for i, t, _ in rows}


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    draw = random.Random(3)
    rows = [(i, text(draw, "cc" if i % 500 == 0 else "aa", 10), "cc" if i % 500 == 0 else "aa") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, train_rows=50)
    assert model.langs == ["aa", "cc"]
    rare = predict_language(docs.where("lang = 'cc'"), model).collect()
    assert [r["lang_pred"] for r in rare] == ["cc"] * 10
    shares = _shares({"a": 10**9, "b": 10**6, "c": 700, "d": 30}, 20_000)
    assert shares["d"] == 1 and shares["c"] * 700 >= 500 and shares["b"] * 10**6 >= 500
    assert 10**9 * shares["a"] + 10**6 * shares["b"] + 700 * shares["c"] + 30 == pytest.approx(20_000)


def test_language_does_not_depend_on_neighbours(spark):
    draw = random.Random(4)
    rows = [(i, text(draw, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 50)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = ["d", "th", "die", "é", "", "on"]
    alone = [model.score(next(slices(pa.array([t])))) for t in short]
    best, score = model.score(next(slices(pa.array(short))))
    assert best.tolist() == [int(b[0]) for b, _ in alone]
    assert score == pytest.approx([s[0] for _, s in alone])


def test_language_of_odd_rows(spark, odd_documents):
    model = fit_languages(odd_documents)
    got = predict_language(odd_documents, model).collect()
    assert len(got) == odd_documents.count()
    preds = {r["row"]["doc_id"]: (r["lang_pred"], r["score"]) for r in got}
    assert [preds[i] for i in (1, 2, 3, 8)] == [("und", 0.0)] * 4 and preds[10][0] == "en"
    assert fit_languages(odd_documents.limit(0)) is None
    assert {r["lang_pred"] for r in predict_language(odd_documents, None).collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark):
    draw, rows = random.Random(2), []
    for i in range(600):
        words = text(draw, draw.choice(list(SYLLABLES)), draw.randrange(30, 90)).split()
        toxic = i % 4 == 0
        for _ in range(4 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_disguised_words_are_restored(labelled):
    reader = Reader(character_model(labelled))
    # Disguised spellings, made up for this test.
    assert [reader.read(x) for x in ("bl0rg1t", "sn@rfle", "quindoxxxx", "b-l-o-r-g-i-t", "5narf|e")] == ["blorgit", "snarfle", "quindox", "blorgit", "snarfle"]


def test_toxicity_of_held_out_and_disguised_rows(spark, labelled):
    fitted = fit_toxicity(labelled.drop("toxic"), labelled.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    held = score_toxicity(labelled.where("doc_id % 5 = 0"), fitted).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["row"]["toxic"]) for r in held]) > 0.97
    clean = text(random.Random(9), "aa", 40)
    made = [(1, f"{clean} bl0rg1t sn4rfle {clean} qu1nd0x b l o r g i t"), (2, clean), (3, None), (4, "")]
    scores = {r["row"]["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(made, "doc_id long, text string"), fitted).collect()}
    assert scores[1] >= 0.5 and max(scores[2], scores[3], scores[4]) < 0.5


def scores_of(spark, fitted, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["score"] for r in sorted(score_toxicity(docs, fitted).collect(), key=lambda r: r["row"]["doc_id"])]


@pytest.fixture(scope="module")
def fitted(labelled):
    return fit_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))


def test_each_form_of_disguise_counts(spark, fitted):
    clean = text(random.Random(9), "aa", 40)
    # Disguised spellings, made up for this test: dots, one or no plain letter left, long and stretched words.
    forms = ["b.l.o.r.g.i.t", "b.l.o.r.g.i.t.", "blor.git", "810r617", "5n4rf13", "qu1ndo" + "x" * 50, "blorgi" + "t" * 5000, "b" + "-" * 90 + "l0rgit"]
    got = scores_of(spark, fitted, [clean, f"{clean} blorgit", *[f"{clean} {form} {clean}" for form in forms]])
    assert got[0] < 0.5 and got[1] > got[0]
    assert {form: score for form, score in zip(forms, got[2:]) if score <= got[0]} == {}


def test_words_spelled_with_spaces_count_wherever_they_stand(spark, fitted):
    clean = text(random.Random(9), "aa", 40)
    # Spaced spellings, made up for this test.
    spaced = "b l o r g i t"
    forms = [f"{clean} {spaced}", f"{spaced} {clean}", f"{clean} {spaced}. {clean}", f"{clean} {spaced}!", f"{clean} a {spaced} {clean}", f"{clean} \u201c{spaced}\u201d", f"{clean} {spaced} i {clean}", f"{clean} b l 0 r g 1 t"]
    # One task reads all texts after one another, so each has a neighbour.
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([clean, *forms, clean])], "doc_id long, text string").coalesce(1)
    got = [r["score"] for r in sorted(score_toxicity(docs, fitted).collect(), key=lambda r: r["row"]["doc_id"])]
    assert got[0] == got[-1]
    assert {form[-40:]: score for form, score in zip(forms, got[1:]) if score <= got[0]} == {}


def test_masked_doubled_and_split_words_count(spark, fitted):
    clean = text(random.Random(9), "aa", 40)
    # Disguised spellings, made up for this test: a masked first or last letter, a doubled letter, pieces.
    forms = ["*lorgit", "#lorgit", "blorgi*", "blorgi#.", "bllorgit", "blorrgiit", "bloorrggit", "blor git", "bl or git", "b lorgit", "bl o rg it"]
    got = scores_of(spark, fitted, [clean, *[f"{clean} {form} {clean}" for form in forms], f"{clean} {forms[0]}", f"{forms[3]} {clean}", clean])
    assert got[0] == got[-1] and {form: score for form, score in zip(forms, got[1:]) if score <= got[0]} == {}
    # Emphasis, hashtags and doubled letters in common words are no disguise.
    assert max(scores_of(spark, fitted, [f"{clean} *the* #and ingg thhe *er on* {clean}", f"{clean} blor", f"git {clean}"])) == pytest.approx(got[0], abs=1e-3)


def test_reader_finds_the_best_of_all_readings(labelled):
    """The decoder's word is as likely as the best of all words that a short token can stand for."""
    model = character_model(labelled)
    reader = Reader(model)
    letters = " abcdefghijklmnopqrstuvwxyz"

    def likelihood(word):
        padded = [0, 0, *[letters.index(c) if c in letters else 27 for c in word], 0]
        return sum(model[x][y][z] for x, y, z in zip(padded, padded[1:], padded[2:]))

    for token in ("1ng", "3r", "th3", "0n@", "d|e", "t*e"):
        readings = itertools.product(*[LOOKS_LIKE.get(c, c) for c in token])
        # Each reading of a sign is as likely as the others; a mask may also stand for nothing.
        channel = lambda option: sum(math.log(0.95) - math.log(len(LOOKS_LIKE.get(c, "x"))) for c in option)
        words = [(likelihood("".join(r)) + channel(token), "".join(r)) for r in readings]
        if "*" in token:
            words.append((likelihood(token.replace("*", "")) + channel(token.replace("*", "")) + math.log(0.5), token.replace("*", "")))
        assert reader.read(token) == max(words)[1]


def test_signs_alone_and_numbers_are_no_disguise(spark, fitted):
    clean = text(random.Random(9), "aa", 40)
    got = scores_of(spark, fitted, [clean, f"{clean} 2024-01-05 3.14 | - *** ... 1984 a.b \u2192 \u2192 \u2192 \u2192 " + "=-" * 20_000 + "a " + "*" * 5000 + "x"])
    assert max(got) < 0.5


def test_toxicity_of_odd_rows(spark, odd_documents, labelled):
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 0), (6, None), (None, 1), (9, 0), (10, 1)], "doc_id long, toxic int")
    got = score_toxicity(odd_documents, fit_toxicity(odd_documents, labels)).collect()
    assert len(got) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in got)
    assert fit_toxicity(odd_documents, labels.limit(0)) is None
    assert {r["score"] for r in score_toxicity(odd_documents, None).collect()} == {0.0}


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_given_rules_and_parts_of_urls(spark):
    cases = [
        ("http://A.Example.NET/en/x?q=/de/#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
        ("http://x.net?a/b", "x.net", "", None, None), ("http://x.net", "x.net", "", None, None),
        ("no url", "", "", None, None), (None, "", "", None, None), ("a://b://c/d", "b:", "//c/d", None, None),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    got = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict or rule is None and got[i]["verdict"] in ("allow", "block")


def test_mined_rules_decide_other_urls(spark):
    kinds = ["http://a.net/casino/1", "http://b.net/casino/2", "http://c.org/fr/news", "http://d.org/fr/news"] * 10
    pages = spark.createDataFrame([*enumerate(kinds), (100, "http://e.com/casino/9"), (101, "http://e.com/news"), (102, "http://e.com/z"), (102, None)], "page_id long, url string")
    got = {(r["page_id"], r["path"]): (r["rule"], r["verdict"], r["mined_rule"]) for r in judge_urls(pages, RULES).collect()}
    assert got[100, "/casino/9"] == (None, "block", ["p:casino"])
    assert got[101, "/news"] == (None, "allow", ["p:news"])
    assert got[102, "/z"] == got[102, ""] == (None, "allow", None)
    assert judge_urls(pages.limit(0), RULES).count() == 0 and judge_urls(pages, {}).where("verdict = 'allow'").count() == 44


def test_mined_rules_equal_counting_all_combinations(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(400):
        tokens = sorted({draw.choice(["h:a", "h:b"]), draw.choice(["p:x", "p:y", "p:z"]), f"p:{draw.randrange(3)}"})
        verdict = "block" if "p:x" in tokens and draw.random() < 0.8 else "allow" if "h:a" in tokens and "p:0" in tokens else None
        rows.append((tokens, verdict))
    got = {(tuple(r["tokens"]), r["verdict"]): (round(r["confidence"], 9), r["support"]) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()}
    sets = {c for tokens, _ in rows for n in (1, 2, 3) for c in itertools.combinations(tokens, n)}
    rules = {}
    for tokens in sets:
        for verdict in ("allow", "block"):
            own = [v for t, v in rows if set(tokens) <= set(t)]
            confidence, share = own.count(verdict) / len(own), sum(v == verdict for _, v in rows) / len(rows)
            if own.count(verdict) >= 4 and confidence >= 0.6 and confidence >= 1.5 * share:
                rules[tokens, verdict] = (round(confidence, 9), own.count(verdict))
    simpler = lambda t, v: any(w == v and set(u) < set(t) and rules[u, w][0] >= rules[t, v][0] for u, w in rules)
    assert got == {(t, v): figures for (t, v), figures in rules.items() if not simpler(t, v)} and len(got) > 1


def test_mined_rules_beat_the_default_on_urls_held_out(spark):
    """A site of which no rule is given gets the verdict that its kind has elsewhere."""
    draw = random.Random(7)
    rows = [(i, f"http://{draw.choice('abcdefgh')}.site{i % 5}.com/{draw.choice(['casino', 'news', 'shop'])}/{i}") for i in range(600)]
    rules = {f"site{k}.com/casino/": "block" for k in range(4)} | {f"site{k}.com/news/": "allow" for k in range(4)}
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    right = [r["verdict"] == ("block" if "/casino/" in r["path"] else "allow") for r in got]
    default = ["/casino/" not in r["path"] for r in got]
    assert np.mean(right) > 0.95 > np.mean(default) + 0.1
