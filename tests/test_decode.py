"""Payload decoding and price parsing."""

import math
import os
import random

import pytest
from hypothesis import given, settings, strategies as st

import bruteforce as B
from quotestream.functions.prices import clean_price
from quotestream.operators import decode as dec
from quotestream.sources.tables import read_table

# (payload, name, price, error); payloads are made up for the test.
CASES = [
    ('{"name":"A", "price":"1,085.00", "time":"09:00:01"}', "A", 1085.0, None),
    ('{"name":"A","price":12.50,"x":1}', "A", 12.5, None),
    ('{"name":2330,"price":"1"}', "2330", 1.0, None),
    ('{"name":"","price":"1"}', "", 1.0, None),
    ('{"name":null,"price":"1"}', "null", 1.0, None),
    ('{"name":"A","name":"B","price":"1"}', "B", 1.0, None),
    ('{"name":"A","price":"1"} junk', "A", 1.0, None),
    ('{"name":[1],"price":"1"}', "[1]", 1.0, None),
    ('{"name":{"a": 1},"price":"1"}', '{"a":1}', 1.0, None),
    ('{"name":"A","price":1e999}', "A", math.inf, None),
    ('{"name":"A","price":"NaN"}', "A", math.nan, None),
    ('  {"name":" A ","price":" 12.5 "}', " A ", 12.5, None),
    ('{"price":"1"}', None, None, "missing_name"),
    ('{"Name":"A","price":"1"}', None, None, "missing_name"),
    ('{"name":"A"}', None, None, "bad_price"),
    ('{"name":"A","price":null}', None, None, "bad_price"),
    ('{"name":"A","price":[1,2]}', None, None, "bad_price"),
    ('{"name":"A","price":true}', None, None, "bad_price"),
    ('{"name":"A","price":"-"}', None, None, "bad_price"),
    ('{"name":"A","price":"nan"}', None, None, "bad_price"),
    ("{'name':'A','price':'1'}", None, None, "bad_json"),
    ('{"name":"A"B", "price":"1"}', None, None, "bad_json"),
    ('{"name":"A","price":"1"', None, None, "bad_json"),
    ('[{"name":"A","price":"1"}]', None, None, "bad_json"),
    ('{"name":"A","price":NaN}', None, None, "bad_json"),
    ('{"name":"A","price":01}', None, None, "bad_json"),
    ("not json at all", None, None, "bad_json"),
    ("", None, None, "bad_json"),
    (None, None, None, "bad_json"),
]

PRICES = [
    ("1,085.00", 1085.0), ("1,2,3", 123.0), ("1.085,50", 1.0855), (" 12.5 ", 12.5),
    ("0", 0.0), ("-3", -3.0), ("1e3", 1000.0), ("12d", 12.0), ("12f", 12.0),
    ("0x1p3", 8.0), ("NaN", math.nan), ("Infinity", math.inf), ("-Infinity", -math.inf),
    ("1e999", math.inf), ("\t7\r", 7.0), (".5", 0.5), ("5.", 5.0),
    ("nan", None), ("inf", None), ("infinity", None), ("", None), ("-", None),
    ("--", None), ("N/A", None), ("12%", None), ("$5", None), ("１２", None), (None, None),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(CASES)],
                               "offset long, value string")
    got = {r.offset: r for r in dec.decode_messages(df).collect()}
    for i, (value, name, price, error) in enumerate(CASES):
        r = got[i]
        assert (r.name, r.error) == (name, error), value
        assert _same(r.price, price), value


def test_clean_price_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PRICES)],
                               "i int, p string")
    got = {r.i: r.v for r in df.select("i", clean_price("p").alias("v")).collect()}
    for i, (text, want) in enumerate(PRICES):
        assert _same(got[i], want), text
        assert _same(B.clean_price(text), want), text


def _price_texts(seed, count):
    """Random price-like texts, plus signed and suffixed special words."""
    rnd = random.Random(seed)
    alphabet = list("0123456789.eE+-xXpPdDfFaAbB ,NnIiTtYyl\t\u3000\uff15\u0663")
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9)))
             for _ in range(count)]
    words = ["inf", "infinity", "nan", "Infinity", "NaN", "INF", "NAN", "InFiNiTy"]
    texts += [pre + w + suf for w in words for pre in ("", "+", "-", " ", "++")
              for suf in ("", "d", "f", " ", ",")]
    texts += ["1e400", "-1e400", "0x1p2000", "1e-400", "4.9e-325", "1.7976931348623157E309"]
    return texts


def test_clean_price_matches_oracle_on_random_texts(spark):
    texts = _price_texts(11, 20000)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, p string")
    got = {r.i: r.v for r in df.select("i", clean_price("p").alias("v")).collect()}
    for i, text in enumerate(texts):
        assert _same(got[i], B.clean_price(text)), repr(text)


def test_valid_plus_rejected_is_everything(spark, data_root):
    m = read_table(spark, os.path.join(data_root, "odd"), "messages")
    valid = dec.valid_quotes(m).count()
    rejected = dec.rejected_messages(m).count()
    assert valid + rejected == m.count()
    counts = {r.outcome: r.rows for r in dec.reject_counts(m).collect()}
    assert sum(counts.values()) == m.count()
    assert counts["valid"] == valid


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_matches_plain_python(spark, data_root, folder):
    m = read_table(spark, os.path.join(data_root, folder), "messages")
    rows = dec.classify_messages(m.select("value")).collect()
    for r in rows:
        name, price, error = B.decode(r.value)
        assert (r.name, r.error) == (name, error), r.value
        assert _same(r.price, price), r.value


names = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]),
                max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(names, st.sampled_from(["1,085.00", "-", "12.5", "NaN", ""]),
                          st.sampled_from(["09:00:01", "23:59:59"])),
                min_size=1, max_size=20))
def test_encode_then_decode_gives_name_back(spark, rows):
    from quotestream.operators.encode import encode_messages
    df = spark.createDataFrame([(i, "1.TW", n, p, t) for i, (n, p, t) in enumerate(rows)],
                               "quote_id long, symbol string, name string, price string, time string")
    enc = encode_messages(df)
    decoded = dec.classify_messages(enc).orderBy("quote_id").collect()
    typed = dec.decode_raw_quotes(df).orderBy("quote_id").collect()
    for (n, _, _), d, t in zip(rows, decoded, typed):
        if t.error is None:
            assert d.name == n
            assert _same(d.price, t.price_value)
        assert d.error == t.error


def test_typed_quote_json(spark):
    df = spark.createDataFrame(
        [(0, 1, "A\"B\\", 1085.0), (0, 2, "x", 1e7), (0, 3, "y", 1e-4), (0, 4, "z", math.nan)],
        "partition int, offset long, name string, price double")
    got = {r.offset: r.json for r in dec.typed_quote_json(df).collect()}
    assert got[1] == '{"name":"A\\"B\\\\","price":"1085.0","time":"null"}'
    assert got[2] == '{"name":"x","price":"1.0E7","time":"null"}'
    assert got[3] == '{"name":"y","price":"1.0E-4","time":"null"}'
    assert got[4] == '{"name":"z","price":"NaN","time":"null"}'
