import random
import re

from shelfspark.operators.aliases import fuzzy_alias_suggestions
from shelfspark.operators.typos import close_spellings, letter_keys


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(9)

    def changed(word):
        letters = list(word)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b", "7"])
        return "".join(letters)

    names = ["oakfordschool", "elmlibrary12", "élanecole", "kite", "old", "ab", "aaaaaaaaaa", "northbridgecentralbranch"]
    texts, known = ({changed(rng.choice(names)) for _ in range(150)} | {""} for _ in range(2))

    def allowed(word):
        return 2 if len(word) >= 8 else int(len(word) >= 4)

    want = {(a, b, edits(a, b)) for a in texts for b in known if a and b and re.sub(r"\D", "", a) == re.sub(r"\D", "", b)
            and edits(a, b) <= min(allowed(a), allowed(b))}
    got = close_spellings(*(spark.createDataFrame([(t,) for t in [*s, None]], "form string") for s in (texts, known)))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) and len({e for *_, e in want}) == 3


def test_suggestions_for_typing_errors(spark):
    registry = spark.createDataFrame([("k1", "Oakford School", "AA"), ("k2", "Elm Library 1", "BB"), ("k3", "Elm Library 2", "BB"),
                                      ("k4", "Ashdale", "AA"), ("k5", "Ashdane", "AA")], "location_key string, location_name string, partner string")
    aliases = spark.createDataFrame([("AA: Old Oakford School", "k1")], "location string, location_key string")
    facts = spark.createDataFrame([("AA: Okaford School", 5), ("AA Oakford Schol", 1), ("BB: Elm Libary 2", 2), ("BB: Elm Library 3", 3), ("AA: Ashdabe", 4),
                                   ("AA: Ashdale", 6), ("somewhere else", 9)], "location string, books_distributed bigint")
    got = {r.location: (r.location_key, r.n_candidates, r.edits) for r in fuzzy_alias_suggestions(registry, aliases, facts).collect()}
    assert got == {"AA: Okaford School": ("k1", 1, 2), "AA Oakford Schol": ("k1", 1, 1), "BB: Elm Libary 2": ("k3", 1, 1),
                   "AA: Ashdabe": (None, 2, 1), "AA: Ashdale": ("k4", 1, 0)}


def test_index_of_long_spellings_is_small_and_stays_on_the_executors(spark):
    name = "alderredmereconsolidatedearlylearningcenterandfamilyliteracyannexformerlytheupperstreetreadingroom"
    texts = spark.createDataFrame([(name,)], "form string")
    assert letter_keys(texts, "form").count() <= 1 + 26 + 26 * 27 // 2
    plan = close_spellings(texts, texts, "form")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
