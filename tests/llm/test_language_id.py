"""Language prediction on made-up texts in invented languages, scored on texts kept aside."""

import random

from quotestream.llm import language_id

SYLLABLES = {"xa": "ka lo mi ren tu".split(), "xb": "sch ein ung ver ü".split(), "xc": "ción os ar ñ ela".split()}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)

    def text(lang):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 60)))

    learn = [(text(lang), lang, 1) for lang in SYLLABLES for _ in range(80)] + [("x", None, 1), (None, "xa", 1), ("12", "xd", 1)]
    model = language_id.train(spark.createDataFrame(learn, "text string, lang string, score int"))
    assert model.languages == ["xa", "xb", "xc"]
    assert (model.weights == 0).mean() > 0.5
    truth = [rng.choice(list(SYLLABLES)) for _ in range(100)]
    rows = [(i, text(lang), 0.5) for i, lang in enumerate(truth)] + [(100, None, 0.5), (101, "", 0.5), (102, "42 !", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, lang in enumerate(truth)) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    empty = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.predict(docs, empty).collect()} == {"und"}


def test_learns_a_language_of_few_texts_with_many_copies(spark):
    rng = random.Random(3)

    def text(lang, size=40):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(size))

    # Long texts in xc begin like those in xa: 30,000 characters or more of digits and one word.
    few = [text("xb") for _ in range(5)]
    late = ["ka " + "1 " * 15_000 + text("xc", 200) for _ in range(30)]
    rows = [(t, "xb") for t in few for _ in range(2000)] + [(text("xa"), "xa") for _ in range(60)] + [
        (t, "xc") for t in late]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=50)
    truth = [rng.choice(list(SYLLABLES)) for _ in range(60)]
    docs = spark.createDataFrame([(i, text(lang)) for i, lang in enumerate(truth)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert sum(got[i] == lang for i, lang in enumerate(truth)) >= 58
