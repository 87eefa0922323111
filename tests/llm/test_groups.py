"""Near duplicates, scoring, packing and sharding against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from batchwise.llm import class_model, jaccard, packing, sharding, vectors


def _components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _near_duplicates(texts):
    """(number of shingles, component) of each text, from comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = _components(sets, links)
    return {i: (len(sets[i]), groups[i]) for i in sets}


def test_near_duplicates_equal_brute_force(documents):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = {1: None, 2: "", 3: "One two", 4: "one  TWO", 5: "one two three"}
    for group in range(6):
        base = draw.choices(words, k=draw.choice([30, 80, 200]))
        for _ in range(25):  # edits that leave some pairs above and some below the threshold
            own = list(base)
            for _ in range(draw.randint(0, 6)):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts[len(texts) + 1] = " ".join(own)
    want = _near_duplicates(texts)
    docs = documents(list(texts.items()))
    for tile_rows in (20_000, 7):
        got = jaccard.near_duplicates(docs, tile_rows=tile_rows).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    kept = jaccard.keep_one_of_each(docs.unionByName(documents([(None, "x"), (None, "x"), (5, "one two three")])))
    assert kept.columns == docs.columns and kept.count() == len({group for _, group in want.values()}) + 1
    assert jaccard.near_duplicates(docs.limit(0)).collect() == []


def test_an_original_is_linked_with_all_its_copies(documents):
    draw = random.Random(8)
    original = [f"w{i}" for i in range(1000)]
    texts = {}
    for i in range(100):  # each is close to the original, but to no other copy
        own = list(original)
        for at in draw.sample(range(1000), 25):
            own[at] = f"x{i}"
        texts[i] = " ".join(own)
    texts[100] = " ".join(original)
    want = _near_duplicates(texts)
    assert {group for _, group in want.values()} == {0}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents(list(texts.items()))).collect()}
    assert sum(got[i] != want[i] for i in want) == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for group in range(20):
        base = draw.normal(size=32)
        for _ in range(10):
            rows.append((len(rows), (base + draw.normal(size=32) * 0.15).tolist(), group % 2))
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, None, 0), (503, [0.0] * 32, 0), (504, [float("nan")] * 32, 0),
             (505, [1.0, None], 0), (None, rows[0][1], 0), (506, [], 1)]
    good = [r for r in rows if r[0] is not None and r[2] is not None and (r[0] < 500 or r[0] == 500)]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(good[a][0], good[b][0]) for a in range(len(good)) for b in range(len(good))
             if a != b and good[a][2] == good[b][2] and unit[a] @ unit[b] >= 0.93]
    degree, want = Counter(a for a, _ in links), _components([r[0] for r in rows if r[0] is not None], links)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for tile_rows in (4_000, 6):
        got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table, tile_rows=tile_rows).collect()}
        found = sum(r.n_links for r in got.values())
        assert 0.97 * len(links) <= found and all(got[i].n_links <= degree[i] for i in want)
        assert all(got[i].component_id == want[i] and got[i].kept == (want[i] == i) for i in want)


def test_cells_find_close_vectors_and_part_the_others():
    draw = np.random.default_rng(6)

    def unit(n):
        rows = draw.normal(size=(n, 48))
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    for parts in (2, 3, 4):
        one, other = unit(600), unit(600)
        other -= (one * other).sum(1, keepdims=True) * one
        other = 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
        a, b = vectors.lattice_cells(one, parts), vectors.lattice_cells(other, parts)
        assert (a[:, :, :, None] == b[:, :, None, :]).any((1, 2, 3)).mean() > 0.975
    met = {}
    for n in (500, 8000):  # the more vectors, the smaller the cells
        cells = np.concatenate([vectors.lattice_cells(unit(500), vectors.parts_for(n)) for _ in range(n // 500)])
        met[n] = sum(int((c * (c - 1) // 2).sum()) for c in (np.unique(t, return_counts=True)[1] for t in cells.reshape(n, -1, 2).swapaxes(0, 1))) / n
    assert met[8000] < 4 * met[500] + 1 and met[8000] < 15


def test_class_model_scores(documents):
    draw = random.Random(5)
    nouns, verbs = [f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]
    texts = [" ".join(x for _ in range(15) for x in (draw.choice(nouns), draw.choice(verbs))) for _ in range(200)]
    docs = documents(list(enumerate([*texts, None, "", "unseen n1"])))
    got = {r.doc_id: r for r in class_model.score_texts(docs, docs["doc_id"] < 150, frequent=12, clustered=12, classes=4).collect()}
    seen = Counter(w for t in texts[:150] for w in [*t.split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    for i, text in enumerate([*texts, "", "", "unseen n1"]):
        own = [*text.split(), ""]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert math.isclose(got[i].base_score, base) and got[i].n_known == sum(seen[w] > 0 for w in own)
    assert class_model.score_texts(docs.limit(0), docs["doc_id"] < 150).collect() == []
    # half of the word order is predictable, so held-out texts are likelier than by frequency alone
    assert sum(got[i].score for i in range(150, 200)) > sum(got[i].base_score for i in range(150, 200))


def test_words_outside_the_clustering_get_classes_by_their_neighbours(documents):
    draw = random.Random(5)
    nouns, verbs = [f"n{i}xx" for i in range(40)], [f"v{i}xx" for i in range(40)]  # endings tell nothing
    docs = documents([(i, " ".join(x for _ in range(15) for x in (draw.choice(nouns), draw.choice(verbs)))) for i in range(300)])
    options = dict(frequent=30, clustered=12, classes=4)
    _, words, _ = class_model.place_words(docs.where("doc_id < 200"), **options)
    own = {bytes(r["piece"]).decode(): r["class"] for r in words.collect()}
    assert not {own[w] for w in nouns} & {own[w] for w in verbs}
    gained = [(r.score - r.base_score) / r.n_tokens 
              for r in class_model.score_texts(docs, docs["doc_id"] < 200, **options).where("doc_id >= 200").collect()]
    assert len(gained) == 100 and min(gained) > 0.2  # knowing the kind of the next word halves the choice: log10(2) = 0.3


def test_packing_keeps_every_byte_and_conflict(documents):
    draw = random.Random(6)
    rows = [(i, "x" * draw.choice([0, 10, 90, 150, 350]) + str(i % 50), None, f"s{draw.randrange(4)}") for i in range(300)]
    docs = documents([*rows, (400, None), (400, None), (None, "y")])
    packed = packing.pack_documents(docs, capacity=200, group_rows=100).collect()
    again = packing.pack_documents(docs.repartition(7, "text"), capacity=200, group_rows=100).collect()
    assert sorted(map(str, packed)) == sorted(map(str, again)) and packing.pack_documents(docs.limit(0)).collect() == []
    bins, covered = defaultdict(list), Counter()
    for r in packed:
        bins[r.bin].append(r)
        covered[r.doc_id] += r.n_bytes
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[3] for r in rows}
    assert covered == {**{i: len(t) + 1 for i, t in text.items()}, 400: 2, None: 2}
    for own in bins.values():
        at = 0
        for r in sorted(own, key=lambda r: r.position):
            assert r.position == at
            at += r.n_bytes
        named = [r.doc_id for r in own if r.doc_id in text]
        assert at <= 200 and len({source[i] for i in named}) == len(named) == len({text[i] for i in named})


def test_best_fit_equals_trying_all_bins():
    draw = random.Random(9)
    for _ in range(200):
        items = [(draw.randint(1, 30), draw.choice([None, "s", "t"]), draw.choice([None, 1, 2, 3])) for _ in range(draw.randint(0, 25))]
        free, held, want = [], [], [None] * len(items)
        for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
            size, *marks = items[i]
            fits = [(free[b], b) for b in range(len(free)) if free[b] >= size and not any(m is not None and m == h for own in held[b] for m, h in zip(marks, own))]
            at = min(fits)[1] if fits else len(free)
            if not fits:
                free.append(30)
                held.append([])
            want[i] = at, 30 - free[at]
            free[at] -= size
            held[at].append(marks)
        assert packing.best_fit(items, 30) == want


def test_shards_are_even_and_keep_copies_together(documents):
    rows = [(i, f"text {i // 3 if i < 300 else i}") for i in range(1000)] + [(i, "hot") for i in range(1000, 1500)]
    docs = documents([*rows, (None, None), (7, "text 2")])
    got = sharding.balanced_shards(docs, shards=8, bucket_rows=50).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r.slot)
    sizes = [len(s) for s in shards.values()]
    assert len(got) == 1502 and len(shards) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    where = {r.doc_id: r.shard for r in got}
    assert sum(len({where[i], where[i + 1], where[i + 2]}) == 1 for i in range(0, 300, 3)) >= 95
    assert sharding.balanced_shards(docs.limit(0)).collect() == []
