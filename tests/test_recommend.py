"""Recommended items: whole lists of unused items, the own group's first, at least as good as the most used ones."""

import os
from collections import Counter, defaultdict

import pytest

from shopstream.operators import recommend
from shopstream.plans import jobs
from shopstream.sources import read_app_log
from tests.conftest import data_root


def lists(rows):
    """Items of each account in order of rank; ranks run from 1 without gaps."""
    got = defaultdict(list)
    for row in sorted(rows.collect(), key=lambda row: row["rank"]):
        got[row.uid].append(row.itemId)
        assert row["rank"] == len(got[row.uid])
    return got


def items_of(uses):
    own = defaultdict(set)
    for uid, item in uses.collect():
        own[uid].add(item)
    return own


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_lists_are_whole_and_as_good_as_the_most_used_items(spark, size):
    base = os.path.join(data_root(), size)
    log, k, cut = read_app_log(spark, base), 10, jobs.DEFAULT_LEARN_UNTIL_MS
    own, got = items_of(recommend.item_uses(log, cut)), lists(jobs.item_recommendations(spark, base))
    catalog = Counter(item for items in own.values() for item in items)
    assert set(got) == {uid for uid, items in own.items() if len(items) < len(catalog)}
    for uid, items in got.items():
        assert len(set(items)) == len(items) == min(k, len(catalog) - len(own[uid]))
        assert set(items) <= set(catalog) - own[uid]
    later = {uid: items - own[uid] for uid, items in items_of(recommend.item_uses(log, 1 << 62)).items() if uid in own}
    most = [item for item, _ in catalog.most_common()]
    ours = sum(bool(items & set(got[uid])) for uid, items in later.items())
    plain = sum(bool(items & set([i for i in most if i not in own[uid]][:k])) for uid, items in later.items())
    assert ours >= 0.9 * plain


def test_groups_and_tastes(spark):
    """Made-up uses: three groups share no items; the last has two tastes, linked by one item that all use."""
    uses = [(f"g{g}u{u}", f"g{g}i{(u * 7 + j * j) % 30}") for g in range(2) for u in range(60) for j in range(6)]
    uses += [(f"g2u{u}", f"t{u % 2}i{(u // 2 * 7 + j * j) % 30}") for u in range(200) for j in range(6)]
    uses += [(f"g2u{u}", "shared") for u in range(200)]
    got = lists(recommend.recommend(spark.createDataFrame(sorted(set(uses)), "uid string, itemId string"), 10))
    for uid, items in got.items():
        assert len(items) == 10
        if uid[1] != "2":
            assert all(item.startswith(uid[:2]) for item in items)
        else:
            assert not any(item.startswith("g") for item in items)
    fitting = [item.startswith(f"t{int(uid[3:]) % 2}") for uid, items in got.items() if uid[1] == "2" for item in items]
    assert sum(fitting) > 0.9 * len(fitting)


def test_few_items_and_no_uses(spark):
    few = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "2"), ("c", "3")], "uid string, itemId string")
    assert lists(recommend.recommend(few, 10)) == {"a": ["3"], "b": ["1", "3"], "c": ["2", "1"]}
    alike = spark.createDataFrame([(u, i) for u in "abcdefgh" for i in "12"], "uid string, itemId string")
    assert lists(recommend.recommend(alike, 10)) == {}
    assert recommend.recommend(few.limit(0)).collect() == []
