"""Secret scans over made-up texts; all keys below are invented for the test."""

import random
import time

from quotestream.llm import secret_scan


def test_finds_invented_keys_and_leaves_the_rest(spark):
    rng = random.Random(6)
    rows, truth = [(0, None, 1), (1, "", 1), (2, "plain words only", 1)], {}
    for i in range(3, 200):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        words = rng.choices(["alpha", "bravo", "charlie", "delta"], k=12)
        if i % 3 == 0:
            before = rng.choice(['é token = "', "password: "]) if i % 2 else 'uses "'
            rows.append((i, " ".join(words) + f" {before}{key} end", 1))
            truth[i] = key
        else:
            rows.append((i, " ".join(words) + " alpha-bravo-charlie-2024 " + "9" * 20 + " example_0000_key_example", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = secret_scan.find_secrets(docs)
    got = {r.doc_id: r for r in found.collect() if r.secret}
    texts = {i: t for i, t, _ in rows}
    assert {i: texts[i][r.start:r.start + r.length] for i, r in got.items()} == truth
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert clean == {i: t and t.replace(truth.get(i, "\0"), "<secret>") for i, t in texts.items()}
    assert secret_scan.find_secrets(docs.limit(3)).collect() == []


def test_judges_every_value_after_a_credential_name(spark):
    # All passwords and keys here are made up for the test.
    rng = random.Random(7)
    values = {0: 'password: "Tr0ub4dor3"', 1: "api_key = QwErTyUiOpAsDfGhJkLz", 2: "passwd='pä$$ w,rd'", 3: "{token:x9!}",
              4: "Secret=é", 5: "access_key=abcDEF123456789012345", 6: "credentials:\n  password: hunter-two",
              7: "secret=token=abc"}
    want = {0: "Tr0ub4dor3", 1: "QwErTyUiOpAsDfGhJkLz", 2: "pä$$ w,rd", 3: "x9!", 4: "é", 5: "abcDEF123456789012345",
            6: "hunter-two", 7: "token=abc"}
    rows = [(i, f"é some text {v} and more") for i, v in values.items()]
    for i in range(10, 100):
        key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=rng.randint(8, 40)))
        rows.append((i, f'alpha bravo password: "{key}" end' if i % 2 else "alpha bravo alpha-bravo-2024 " + "9" * 20))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs).where("doc_id < 10").collect()
    texts = dict(rows)
    assert {r.doc_id: texts[r.doc_id][r.start:r.start + r.length] for r in found} == want
    assert len(found) == len(want)
    assert {0, 1} <= {r.doc_id for r in found if r.secret}


def test_redacts_rows_without_an_id_and_with_a_shared_one(spark):
    # The passwords are made up for the test.
    rows = [(None, "a password: fox7trot9"), (None, "no key, but more text than that"), (None, "token=k1lo and so on"),
            (4, "password: x1y2z3"), (4, "some plain text under the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = secret_scan.redact(docs, secret_scan.find_secrets(docs)).collect()
    assert sorted(r.text for r in clean) == sorted([
        "a password: <secret>", rows[1][1], "token=<secret> and so on", "password: <secret>", rows[4][1]])


def test_leaves_structured_text_and_other_scripts_alone(spark):
    # All texts here are made up for the test.
    rows = ['{"token":null,"items":[{"id":1,"name":"chair"},{"id":2}],"text":"keepme"}', "token:這是第1個句子。後面還有2句",
            "token = get_token(user1)", "secret: true, level: 2", "password=(see page 12)"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    clean = secret_scan.redact(docs, secret_scan.find_secrets(docs)).orderBy("doc_id").collect()
    assert [r.text for r in clean] == rows


def test_learns_from_many_copies_of_one_finding(spark):
    # The passwords are made up for the test.
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 30 > 0, 'password: fox7trot9', concat('a plain number ', repeat('7', 20 + id % 9))) as text")
    found = secret_scan.find_secrets(docs, learn_findings=20)
    assert {(r.doc_id % 30 > 0, r.secret) for r in found.collect()} == {(True, True), (False, False)}


def test_time_grows_with_the_text(spark):
    def seconds(copies):
        docs = spark.createDataFrame([(1, "some words password: x1y2z3w4 " * copies)], "doc_id long, text string")
        began = time.time()
        assert secret_scan.candidates(docs).count() == copies
        return time.time() - began

    seconds(10)
    few = seconds(10_000)
    assert seconds(100_000) < 20 * few + 5
