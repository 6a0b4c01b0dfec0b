"""Near words against a comparison of all pairs, and groups on small built words."""

import random

from changeflow.llm.spelling import near_words, pivots, spelling_groups, word_counts, words_of


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(1200)} | {"aaaaa", "aaaaaa", "ababab", "bababab", "a" * 300, "a" * 301}
    counts = spark.createDataFrame([(w, 3, 1) for w in words], "word string, n long, near int")
    got = [(r["word"], r["near"]) for r in near_words(counts).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_pivots_are_the_cheapest_pairs_that_do_not_overlap():
    draw = random.Random(4)
    for _ in range(300):
        grams = [(i, draw.randint(0, 9)) for i in sorted(draw.sample(range(12), draw.randint(3, 8)))]
        left, right = pivots(grams)
        rank = dict(grams)
        assert right - left >= 2
        assert rank[left] + rank[right] == min(a + b for i, a in grams for j, b in grams if j - i >= 2)


def test_forms_lead_to_roots(spark):
    words = {"kitchen": 100, "kitchon": 40, "kitchan": 40, "kitcon": 7, "garden": 50, "gardon": 26, "window": 9}
    got = {r["word"]: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == {
        "kitchen": (None, "kitchen", 100, 2, None), "kitchon": ("kitchen", "kitchen", 40, 3, 100), "kitchan": ("kitchen", "kitchen", 40, 2, 100),
        "kitcon": ("kitchon", "kitchen", 7, 1, 40), "garden": (None, "garden", 50, 1, None), "gardon": (None, "gardon", 26, 1, None),
        "window": (None, "window", 9, 0, None)}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-Été École, d'abc1ABCDE abcde"), (None, "ABCDE"), (3, None), (4, "")], "doc_id long, text string")
    assert {tuple(r) for r in word_counts(words_of(docs)).collect()} == {("abcde", 3)}
    assert sorted(r["word"] for r in words_of(docs.where("doc_id = 1")).collect()) == sorted(["Été"] * 2 + ["École", "d", "abc", "abcde", "abcde"])
    assert spelling_groups(word_counts(words_of(docs.where("false")))).count() == 0
