"""SimHash groups against all pairs compared one by one."""

import random

import pytest
import xxhash

from seriesflow.llm.components import connected_components
from seriesflow.llm.simhash import (block_masks, drop_near_duplicates, fingerprints, link_shard, near_duplicates,
                                    near_links, text_fingerprint)


def groups_by_hand(values, radius):
    group = {v: v for v in values}
    find = lambda v: v if group[v] == v else find(group[v])
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                group[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def near_values(seed, centres=12, each=8):
    rng = random.Random(seed)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    return sorted({flip(c, rng.randrange(0, 7)) for c in (rng.getrandbits(64) for _ in range(centres))
                   for _ in range(each)})


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    text = "The  cat\nsat on THE mat É"
    grams = ["the cat sat on", "cat sat on the", "sat on the mat", "on the mat É"]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text) == want
    assert text_fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", seed=42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_tree_links_join_the_same_groups_as_all_pairs():
    for seed in range(5):
        values = near_values(seed)
        random.Random(seed).shuffle(values)
        group = {v: v for v in values}
        find = lambda v: v if group[v] == v else find(group[v])
        for a, b in link_shard(values, 4):
            assert find(a) is not None
            group[find(a)] = find(b)
        want = groups_by_hand(values, 4)
        assert len({(find(v), want[v]) for v in values}) == len(set(want.values())) == len({find(v) for v in values})


@pytest.mark.parametrize("max_shard", [20_000, 5])
def test_links_across_shards_are_complete(spark, max_shard):
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = near_values(9, 20, 6)
    table = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    links = near_links(table, 4, max_shard)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups_by_hand(values, 4)
    pairs = {(got.get(signed(v), signed(v)), want[v]) for v in values}
    assert len(pairs) == len(set(want.values())) == len({p[0] for p in pairs})


def test_masks_cover_every_choice_of_blocks():
    assert [len(block_masks(4, s)) for s in (1, 2, 3)] == [5, 15, 35]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (2, None), (8, ""), (4, "all other words here now"),
            (4, "all other words here now"), (None, text), (None, "nothing like the rest of them")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (2, 2), (8, 2), (4, 4), (4, 4), (None, 3), (None, None)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprints(docs).count() == len(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(3, text.upper()), (2, None), (4, "all other words here now"), (None, "nothing like the rest of them")], key=repr)
