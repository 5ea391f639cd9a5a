"""Languages of texts, on two small languages made up for these tests."""

import random

from cartwheel.llm import language_mixture

SYLLABLES = {"xa": ["tor", "mik", "lan", "pes", "dru"], "xb": ["éa", "ouli", "nié", "aso", "ulé"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def words(lang, n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, *row, "clash") for i, row in enumerate(rows)], SCHEMA)


def learned(spark):
    return language_mixture.fit(documents(spark, [(words(lang, 200, i), lang) for i in range(5) for lang in SYLLABLES]
                                          + [(None, "xa"), ("", "xb"), ("tor", None)]))


def test_unseen_texts_get_their_languages(spark):
    models = learned(spark)
    mixed = f"{words('xa', 30, 50)} {words('xb', 90, 51)}"
    texts = [words("xa", 40, 52), words("xb", 3, 53), mixed, words("xb", 60_000, 54), "ÉA, TORMIK LANPES!"]
    got = language_mixture.document_mixtures(documents(spark, [(t, None) for t in texts]), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["xa", "xb", "xb", "xb", "xa"]
    assert [len(r.languages) for r in got[:4]] == [1, 1, 2, 1]
    assert abs(got[2].score - 0.75) < 0.05 and got[0].score == 1


def test_text_without_letters_is_unknown(spark):
    texts = [None, "", " \n", "12 + 3", "— “…” 🙂"]
    got = language_mixture.document_mixtures(documents(spark, [(t, None) for t in texts * 2]), learned(spark)).collect()
    assert [(r.lang_pred, r.score, r.languages) for r in got] == [("und", 0.0, [])] * 10


def test_nothing_learned_and_nothing_to_judge(spark):
    nothing = language_mixture.fit(documents(spark, [("tor", None), (None, "xa")]))
    got = language_mixture.document_mixtures(documents(spark, [("tor", "xa")]), nothing).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert language_mixture.document_mixtures(empty, language_mixture.fit(empty)).count() == 0


def test_held_out_documents(spark, scratch):
    rows = [(words(lang, 20, i), lang) for i in range(40) for lang in SYLLABLES]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    got = language_mixture.document_languages(spark, scratch).collect()
    assert len(got) == 80 and 10 < sum(r.held_out for r in got) < 35
    assert all(r.lang_pred == rows[r.doc_id][1] for r in got)
