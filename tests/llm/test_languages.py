import random

from pyspark.sql import functions as F

from shelfspark.llm.languages import held_out, identify, train

# Syllables of made-up languages.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ein ö ver", "cc": "zh qi xu ñe lo"}


def _texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        yield i, " ".join(words).capitalize() + ".", lang


def test_held_out_accuracy(table):
    docs = table(list(_texts(900, 1)), "doc_id long, text string, lang string")
    model = train(docs.where(~held_out()), rows_per_language=150)
    got = identify(docs, model, keep=["doc_id", "lang"]).where(held_out()).collect()
    assert len(got) > 100 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    # Sure where right: the mean score is near the accuracy.
    assert sum(r.score for r in got) / len(got) > 0.9
    assert (model.weights == 0).mean() > 0.5


def test_odd_tables(table):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, None, "aa", "x"), (2, "", None, None), (3, "12 % é", "aa", "x"), (3, "12 % é", "aa", "x"), (None, "😀 42", "bb", "")]
    docs = table(rows, schema)
    got = identify(docs.drop("score"), train(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred == "und") for r in got) == [(0, True), (1, True), (2, True), (3, False), (3, False)]
    empty = table([], schema)
    assert train(empty) is None and identify(empty, None).count() == 0
    assert {r.lang_pred for r in identify(docs.where(F.col("text").isNotNull()), None).collect()} == {"und"}
