"""Text operators against brute force, on small rows made up for these tests."""

import itertools
import os
import random
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import (html_text, language_model, licenses, line_dedup, near_duplicates, piece_transducer, quality,
                           source_mixing, toxicity)
from cartwheel.session import cut_lineage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, words string"


def made_up_text(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n))


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, source(i), len(t or ""), 7, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = made_up_text(1, 80)
    words = base.split()
    near = " ".join([*words[:40], "changed", *words[41:]])
    line = made_up_text(2, 12)
    return [base, base, near, None, "", " \t\n ", "one two", "one two", made_up_text(3, 30_000), f"{line}\n{made_up_text(4, 60)}",
            f"{made_up_text(5, 60)}\n{line}", f"{made_up_text(6, 55)}\n{line} more", "the end of it"]


def test_near_duplicates(spark, texts):
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), words=4, percent=85).collect()
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    smallest = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                smallest[i] = min(smallest[i], smallest[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_large_group_of_near_copies_is_one_component(spark):
    words = made_up_text(9, 100).split()
    copies = [" ".join([*words[:i], f"own{i}", *words[i + 1:]]) for i in range(100)]
    rows = near_duplicates.near_duplicate_groups(documents(spark, copies), words=4, percent=85).collect()
    assert {r.component_id for r in rows} == {0}


def test_shared_passages_make_few_pairs(spark, monkeypatch):
    """Documents of shared passages that are not alike: none may be compared in full."""
    passages = [" ".join(f"p{p}w{w}" for w in range(60)) for p in range(12)]
    texts = [" ".join((*mix, f"own{i}")) for i, mix in enumerate(itertools.combinations(passages, 4))]
    compared, verified = [], near_duplicates._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), words=4, percent=85).collect()
    assert all(row.component_id == row.doc_id for row in rows)
    assert sum(compared) <= len(texts)


def test_repeated_lines(spark, texts):
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    # 1 copies 0, 2 has one word changed, 7 copies 6, 10 repeats a line of 9, and 11 has it with one word more.
    assert {(r.doc_id, r.pos) for r in rows} == {(1, 0), (2, 0), (7, 0), (10, 1), (11, 1)}
    kept = line_dedup.without_repeated_lines(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    by_id = {r.doc_id: r for r in kept.collect()}
    assert len(by_id) == len(texts) and by_id[1].text == "" and by_id[3].text is None
    assert by_id[10].text == texts[10].split("\n")[0] and by_id[10].n_chars == len(by_id[10].text)


def test_copy_of_short_lines_leaves_nothing(spark):
    poem = "one\n\ntwo words\nand then four words"
    rows = line_dedup.without_repeated_lines(documents(spark, [poem, poem, "one\nnew"])).collect()
    assert {r.doc_id: r.text.split() for r in rows} == {0: poem.split(), 1: [], 2: ["new"]}


def word_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_texts_are_fetched_once_the_hashes_are_settled(spark, texts, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(line_dedup, "cut_lineage", noted)
    line_dedup.repeated_lines(documents(spark, texts)).collect()
    fetching = [plan for plan in plans if "places" in plan and "text" in plan]
    # Otherwise shuffled hashes and shuffled texts take disk at the same time.
    assert fetching and not any("half" in plan for plan in fetching)


def test_lines_go_only_next_to_one_that_stays(spark):
    pick = random.Random(8)
    lines = [made_up_text(i, 7).split() for i in range(3)]
    # Chains of edits, so that many lines are near a line that goes itself.
    for _ in range(120):
        line = list(pick.choice(lines[-6:]))
        place = pick.randrange(len(line))
        line[place:place + 1] = pick.choice([["new"], ["new", line[place]], [f"w{pick.randrange(4)}"], [] if len(line) > 5 else ["b"]])
        lines.append(line)
    texts = ["\n".join(map(" ".join, lines[i::11])) for i in range(11)]
    kept, gone = [], set()
    for i, text in enumerate(texts):
        for pos, line in enumerate(text.split("\n")):
            words = line.split()
            if any(words == other or min(len(words), len(other)) >= 5 and word_edit(words, other) for other in kept):
                gone.add((i, pos))
            else:
                kept.append(words)
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert len(gone) > 30 and {(r.doc_id, r.pos) for r in rows} == gone and len(rows) == len(gone)


def test_documents_of_very_many_lines(spark):
    lines = [f"line {i} of one very long document {i * i}" for i in range(60_000)]
    texts = ["\n".join(lines), "\n".join(line + " more" for line in lines)]
    kept = line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert kept[0].text == texts[0] and kept[1].text == ""


def test_mixture_meets_its_targets(spark):
    texts = [made_up_text(i, 5 + 37 * i % 90) for i in range(60)] + [None, ""]
    rows = source_mixing.mixed_documents(documents(spark, texts, lambda i: None if i % 4 == 3 else f"s{i % 4}")).collect()
    assert len(rows) == len(texts)
    assert all(r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.doc_id % 4] += r.taken
        target[r.doc_id % 4] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_quality_measures(spark, texts):
    texts = [*texts, "# a b c a b c\n$ %\n$ %\n \n"]
    for r in quality.text_quality(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_toxicity_learns_misspellings():
    # "grumbo" is a made-up insult; toxic texts hold a few of its forms
    pick = random.Random(3)

    def insulting(i, forms):
        words = made_up_text(i, 60).split()
        return " ".join([*words[:20], *(f"grumbo{pick.choice(forms)}" for _ in range(3)), *words[20:]])

    clean = [made_up_text(i, 60) for i in range(600)]
    toxic = [insulting(i, ["", "s", "id", "ly"]) for i in range(1000, 1300)]
    model = toxicity.train(clean + toxic, np.array([0] * 600 + [1] * 300))
    unseen = [insulting(i, ["lish", "hed", "xx"]) for i in range(2000, 2050)]
    assert (model.scores(unseen) >= 0.5).mean() > 0.9
    assert (model.scores([made_up_text(i, 60) for i in range(3000, 3050)]) < 0.5).mean() > 0.9
    assert len(model.scores([None, "", "grumbo " * 200_000])) == 3


@pytest.mark.parametrize("missing", ["labels", "documents", "texts"])
def test_toxicity_without_labelled_texts(spark, scratch, missing):
    docs = documents(spark, ["some words", None, ""] if missing != "texts" else [None, None])
    docs.where(str(missing != "documents")).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, toxic int")
    labels.where(str(missing != "labels")).write.parquet(f"{scratch}/labels.parquet")
    rows = toxicity.document_toxicity(spark, scratch).collect()
    assert [r.predicted for r in rows] == [0] * (0 if missing == "documents" else docs.count())


def test_likelihood_prefers_ordered_text(spark):
    sentence = "the small dog sees a big cat and then it runs to us"
    ordered, mixed = " ".join([sentence] * 40), sentence.split() * 40
    random.Random(1).shuffle(mixed)
    rows = language_model.text_likelihoods(documents(spark, [ordered] * 60 + [" ".join(mixed), None, ""])).collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].mean_log_likelihood > by_id[60].mean_log_likelihood
    assert by_id[61].n_words == 0 and by_id[61].mean_log_likelihood is None and by_id[62].log_likelihood == 0


def test_licenses(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + licenses.TEXTS["MIT"][2].upper().replace(",", " ,")
    texts = [mit, "Text\nReleased under the MIT Licence!", "Licensing is hard", None, ""]
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.license_matches(
        documents(spark, texts), licenses.known_licenses()).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


@pytest.mark.parametrize("name", ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"])
def test_whole_license_is_known_however_its_lines_break(name):
    text = (Path(licenses.__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8")
    known = {licenses.canonical(t) for t in licenses.known_licenses()[name]}
    for width in (60, 75, 100):
        # Copyright statements keep lines of their own.
        broken = [p if "Copyright" in p else textwrap.fill(p, width) for p in text.split("\n\n")]
        assert licenses.canonical("\n".join(broken)) in known


def test_license_on_one_line_with_its_copyright():
    text = "Copyright (c) 2020 Someone. " + licenses.TEXTS["MIT"][2]
    assert licenses.canonical(text) == licenses.canonical(licenses.TEXTS["MIT"][2])


def test_pieces_equal_the_library(texts):
    file = piece_transducer.default_model_file()
    with open(file, "rb") as model:
        own = piece_transducer.PieceTransducer(model.read())
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    pick = random.Random(5)
    odd = ["".join(pick.choice("ab  \t\n▁éñ中😀thein\x00!rr") for _ in range(pick.randint(1, 30))) for _ in range(3000)]
    for text in [*filter(None, texts), *odd, " " * 40, "rrrrrr", "a" * 50]:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text.replace("▁", " ")


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>menu</a></nav><div id=wrap><div class="cookie-notice">
    <p>We use cookies, and this notice is long.</p></div><div class=content><h2>Title &amp; more</h2><p>First
    para<b>graph</b> of a longer text.<p>Second one, longer than the first, to be sure.</div><div class="comments"><p>A reader
    writes a long comment here, so long that it might win.</p></div></div><footer>end</footer></body></html>"""
    assert html_text.main_text(page) == ("Title & more\nFirst paragraph of a longer text.\n"
                                         "Second one, longer than the first, to be sure.")
    assert html_text.main_text(None) == html_text.main_text("<p> </p>") == ""


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='site no-sidebar'", "div id=menu", "form action=x",
                                     "div class='post comments-open'"])
def test_main_text_inside_misleading_element(wrapper):
    text = "An article of one sentence, long enough to hold most of the text."
    parts = "".join(f"<div class='elementor-widget'><p>{text}</p></div>" for _ in range(3))
    page = f"<body><{wrapper}><div class=sidebar><a href=x>Other pages</a></div><div>{parts}</div></{wrapper.split()[0]}></body>"
    assert html_text.main_text(page) == "\n".join([text] * 3)


@pytest.mark.parametrize("tail", ["<a " * 300_000, "<a '>x</a> <b \">" * 60_000 + "'", '<a ">" ' * 100_000, "<!" * 300_000])
def test_long_pages_of_unclosed_tags(tail):
    assert html_text.main_text(f"<body><p>{'Plain words. ' * 20_000}</p>{tail}").startswith("Plain words. Plain")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates.near_duplicate_groups, line_dedup.without_repeated_lines, source_mixing.mixed_documents,
                     quality.text_quality, language_model.text_likelihoods):
        assert operator(none).count() == 0


def test_mixing_keeps_rows_without_an_id_or_with_a_repeated_one(spark, scratch):
    texts = documents(spark, [made_up_text(i, 50) for i in range(40)], lambda i: "only")
    ids = texts.withColumn("doc_id", F.when(F.col("doc_id") < 10, F.lit(None)).when(F.col("doc_id") < 20, 7).otherwise(F.col("doc_id")))
    docs = ids.unionByName(ids.where("doc_id = 39"))
    rows = corpus_pipeline.mix_sources(spark, docs, scratch)
    # A single source is taken whole, once.
    assert sorted(r.text for r in rows.collect()) == sorted(r.text for r in docs.collect())


def test_pipeline(spark, scratch):
    texts = [made_up_text(i, 80) for i in range(20)]
    documents(spark, [*texts, texts[0], None, ""]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} <= set(range(20)) and all(r.round_trip for r in rows) and rows
