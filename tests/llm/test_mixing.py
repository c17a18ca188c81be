"""Every stretch of the mix holds each source's share, less than one block off."""

import numpy as np
import pytest

from quotestream.llm import mixing


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 3, "b": 5, "c": 2}, {"x": 97, "y": 1, "z": 2, "w": 33}])
def test_schedule_stays_within_one_block(shares):
    slots, period = mixing.schedule(shares), sum(shares.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    for name, own in slots.items():
        for upto in range(period + 1):
            assert abs(sum(s < upto for s in own) - upto * shares[name] / period) < 1


def test_mix_keeps_rows_and_shares(spark):
    rows = [(i, "hot" if i % 3 else ["b", "c", None][i % 9 // 3], i) for i in range(2000)] + [(5, "hot", 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    out = mixing.mix_sources(docs, {"hot": 2, "b": 1, "c": 1, "": 1}, block_rows=4, period=5).collect()
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:3]) for r in out)
    order = sorted(out, key=lambda r: (r.mix_slot, r.mix_row))
    for upto in range(0, 900, 7):
        assert abs(sum(r.source == "hot" for r in order[:upto]) - 0.4 * upto) <= 4 + 4
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_mix_keeps_the_given_weights_over_many_periods(spark):
    weights = {"a": 0.61834, "b": 0.37126, "c": 0.0101, "d": 0.0003}
    docs = spark.range(120_000).selectExpr(
        "id as doc_id", "case when id % 100 < 58 then 'a' when id % 100 < 95 then 'b' "
        "when id % 100 < 98 then 'c' else 'd' end as source")
    out = mixing.mix_sources(docs, weights, block_rows=4, period=50).orderBy("mix_slot", "mix_row").toPandas()
    assert not out.duplicated(["mix_slot", "mix_row"])[:110_000].any()
    upto = np.arange(1, 110_001)
    for name, weight in weights.items():
        assert np.abs((out.source[:110_000] == name).cumsum() - weight * upto).max() < 4


def test_counts_before_periods_stay_within_one_slot():
    shares = [5_000_011, 3_000_017, 999_983, 101, 1]
    before = mixing.slots_before(shares, 1000, 20_000)
    wanted = np.outer(np.arange(20_001) * 1000, np.array(shares) / sum(shares))
    assert (before.sum(axis=1) == np.arange(20_001) * 1000).all() and np.abs(before - wanted).max() < 1


@pytest.mark.parametrize("blocks, shares, period", [
    ([400, 3000, 50, 7], [10, 20, 5, 1], 20), ([1], [3], 5), ([5, 5, 5], [1, 1, 1], 4), ([2, 900], [1000, 1], 10),
    ([3, 1, 700, 90], [1, 1, 999_983, 17], 64)])
def test_every_phase_keeps_the_shares_of_what_is_left(blocks, shares, period):
    planned = mixing.phases(blocks, shares, period)
    order = []
    for phase, following in zip(planned, [*planned[1:], None]):
        turns = {}
        for p in range(len(phase.before) - 1):
            for i, own in enumerate(phase.places(p)):
                turns.update({p * phase.length + slot: i for slot in own.tolist()})
        size = (following.start if following else sum(blocks)) - phase.start
        part = [turns[slot] for slot in range(size)]
        left = [n - k for n, k in zip(blocks, phase.used.tolist())]
        total = sum(share for share, n in zip(shares, left) if n)
        for i, n in enumerate(left):
            done = np.cumsum([turn == i for turn in part])
            assert np.abs(done - np.arange(1, size + 1) * (shares[i] / total if n else 0)).max() < 2
        order += part
    assert [order.count(i) for i in range(len(blocks))] == blocks


def test_all_rows_of_skewed_sources_have_places_of_their_own(spark):
    docs = spark.range(11_100).selectExpr(
        "id as doc_id", "case when id < 10000 then 'a' when id < 11000 then 'b' else 'c' end as source")
    out = mixing.mix_sources(docs, block_rows=16).orderBy("mix_slot", "mix_row").toPandas()
    assert len(out) == 11_100 and not out.duplicated(["mix_slot", "mix_row"]).any()
    # Shares are 10 : 3.16 : 1 at first; once c has run out, 10 : 3.16; the rest is a.
    start = out.index[out.source == "c"].max() + 1
    end = out.index[out.source == "b"].max()
    count = (out.source[start:end] == "b").cumsum()
    assert end > 4000 and np.abs(count - np.arange(1, end - start + 1) / (1 + 10 ** 0.5)).max() <= 16
