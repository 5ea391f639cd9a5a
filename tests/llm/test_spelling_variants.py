"""Spelling variants against all pairs, on words made up for these tests."""

import random

from cartwheel.llm import spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))


def test_groups_equal_all_pairs(spark):
    pick = random.Random(3)
    counts = {}
    for base in ["banana" * 2, "réponse", "straßenbahn", "x" * 3000, "abcdefg"]:
        for depth in (1, 1, 2, 2, 3, 3, 3):
            word = list(base)
            for _ in range(depth):
                place = pick.randrange(len(word))
                word[place:place + 1] = pick.choice([[], ["b"], ["é", word[place]], ["z"]])
            counts["".join(word)] = pick.choice([2, 3, 20, 30, 300])
        counts[base] = 5000
    got = spelling_variants.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(counts)))


def test_many_words_of_one_letter_mix(spark):
    # Words that fall into one block, which is then cut into parts.
    pick = random.Random(4)
    words = {"".join(pick.sample("aabbccddeeffgghh", 16)) for _ in range(9000)}
    swapped = {w[:5] + "a" + w[6:] for w in list(words)[:50]}
    counts = {w: 2 for w in words} | {w: 40 for w in swapped - words}
    near = spelling_variants.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    wanted = {w: sum(one_edit(w, v) for v in counts) for w in swapped}
    assert {r.word: r.n_near for r in near if r.word in wanted} == {w: n for w, n in wanted.items() if n}


def test_words_of_texts(spark):
    texts = ["Letters LETTERS, letterß; short", "ÉCOLIERS écoliers éCOLIERS", None, "", "letters1letters"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs).collect()}
    assert got == {"letters": 4, "écoliers": 2}  # É is no a-z letter, so it keeps its case
    dropped = {r.word: r.n for r in spelling_variants.word_counts(docs, drop_one_in=1).collect()}
    assert all(len(w) >= 7 for w in dropped)
    assert spelling_variants.spelling_groups(spelling_variants.word_counts(docs.limit(0))).count() == 0
