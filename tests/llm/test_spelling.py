import random
from collections import Counter

from tidepool.llm.spelling import letter_runs, near_pairs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_equal_comparing_all_words(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(600)})
    found = {tuple(r) for r in near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}


def test_forms_and_roots_equal_a_plain_computation(spark):
    rng = random.Random(4)
    counts = {w: int(2 ** rng.uniform(0, 12)) for w in {"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(400)}}
    occurrences = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS n")
    found = {r.word: r for r in spelling_variants(occurrences).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 2 * known[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert found.keys() == known.keys()
    for word, row in found.items():
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[word], root(word), known[word], len(near[word]), known.get(form[word]))


def test_chains_end_at_their_last_form(spark):
    chain = {"aaaaaa": 3, "aaaaab": 6, "aaaabb": 12, "aaabbb": 24, "aabbbb": 48, "abbbbb": 96}
    rows = spark.createDataFrame(list(chain.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS n")
    assert {r.word: r.root for r in spelling_variants(rows).collect()} == dict.fromkeys(chain, "abbbbb")


def test_runs_of_letters(documents):
    docs = documents((1, "Ärger ÄRGER x2y"), (2, None), (3, ""), (None, "Ab"), (5, "word " * 200_000))
    found = Counter((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert found == {(1, "Ärger"): 2, (1, "x"): 1, (1, "y"): 1, (None, "ab"): 1, (5, "word"): 200_000}


def test_odd_words(spark):
    rows = [(None,), ("abcde",), ("abcde",), ("abcde",), ("abcd",), ("abcd",), ("abcd",), ("",)]
    assert [tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()] == [("abcde", None, "abcde", 3, 0, None)]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
