import re

import xxhash

from areapanel.llm.components import components
from areapanel.llm.simhash import drop_near_duplicates, group_near_duplicates


def fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Index of the first member of each fingerprint's group, by comparing all pairs."""
    parent = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and parent[i] != parent[j]:
                    parent[i] = parent[j] = min(parent[i], parent[j])
                    changed = True
    return parent


def test_groups_match_all_pairs(odd_docs, odd_rows):
    for distance in (3, 12):
        found = group_near_duplicates(odd_docs, distance=distance).collect()
        prints = [fingerprint(t) for _, t in odd_rows]
        group = groups(prints, distance)
        least: dict = {}
        for (key, _), g in zip(odd_rows, group):
            if key is not None:
                least[g] = min(least.get(g, key), key)
        want = [(k, p, least.get(g)) for (k, _), p, g in zip(odd_rows, prints, group)]
        got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found]
        assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    grouped = group_near_duplicates(odd_docs)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, (r[0] for r in grouped.select("component_id").distinct().collect())))
    assert drop_near_duplicates(no_docs).count() == group_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 201: 200}
