"""Near duplicates, benchmark passages, mixing and toxicity against plain versions, on made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from regionpanel.llm import components, decontamination, mixing, simhash, toxicity


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(301, 300), (300, 301)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of({n for link in links for n in link}, links)


@pytest.mark.parametrize("limit", [256, 4])
def test_all_close_fingerprints_are_linked(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    dice = random.Random(1)
    prints = set()
    for _ in range(12):
        centre = dice.getrandbits(64)
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in dice.sample(range(64), dice.choice([0, 1, 1, 2, 3]))))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    got = {tuple(sorted((r.a, r.b))) for r in simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    want = {tuple(sorted(pair)) for pair in combinations(signed, 2) if ((pair[0] ^ pair[1]) & (1 << 64) - 1).bit_count() <= 2}
    assert got == want


def copies(spark):
    dice = random.Random(5)
    base = [" ".join(dice.choice("abcdefghijklmnop") * dice.randint(1, 6) for _ in range(90)) for _ in range(6)]
    rows = [(k, base[k % 6].upper() if k % 4 == 0 else base[k % 6] + (" end" if k % 5 == 0 else "")) for k in range(30)]
    rows += [(50, None), (51, ""), (52, "two words"), (None, base[0]), (7, base[1]), (60, "  two \t words ")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit(1)).withColumn("root", F.lit("x"))


def test_near_duplicates_equal_all_pairs(spark):
    docs = copies(spark)
    rows = docs.collect()
    prints = {plain_fingerprint(r.text) for r in rows}
    roots = groups_of(prints, [p for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 2])
    first = {}
    for r in rows:
        if r.doc_id is not None:
            root = roots[plain_fingerprint(r.text)]
            first[root] = min(first.get(root, r.doc_id), r.doc_id)
    want = sorted(((r.doc_id, f"{plain_fingerprint(r.text):016x}", first[roots[plain_fingerprint(r.text)]]) for r in rows), key=repr)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=repr) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for _, _, c in want})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_copies_with_a_shared_id_leave_the_other_text(spark):
    first, other = ("the first text has words of its own " * 3).strip(), "nothing like that stands in here at all"
    docs = spark.createDataFrame([(1, first), (5, first), (5, other), (6, other), (None, first)], "doc_id long, text string")
    got = sorted(map(tuple, simhash.without_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(1, first), (5, other), (None, first)], key=repr)


def test_different_texts_with_one_id_stay_and_equal_ones_without_an_id_leave_one(spark):
    texts = ["the first text has words of its own", "nothing like that stands in here at all", "a third one on yet another matter"]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (7, texts[2]), (9, texts[2]), *[(None, t) for t in texts for _ in range(2)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(5, texts[0]), (5, texts[1]), (7, texts[2]), *[(None, t) for t in texts]], key=repr)
    for parts in (1, 4):
        assert sorted(map(tuple, simhash.without_near_duplicates(docs.repartition(parts)).collect()), key=repr) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edited_passages_are_found(spark):
    dice = random.Random(2)
    prose = lambda n: " ".join("".join(dice.choices("aeioustrnl", k=dice.randint(2, 8))) for _ in range(n))
    passages = [(k, prose(dice.randint(8, 40))) for k in range(20)]
    index = decontamination.PassageIndex(passages)
    for item, text in passages:
        changed = list(text)
        for _ in range(int(len(text) * decontamination.EDIT_RATE)):
            place = dice.randrange(len(changed))
            changed[place : place + dice.randint(0, 1)] = dice.choice(["", "#"])
        doc = prose(30) + " " + "".join(changed).upper() + " " + prose(30)
        hits = {i: (start, end, n) for i, start, end, n in index.search(doc)}
        assert set(hits) == {item}
        start, end, n = hits[item]
        assert edits(text, doc[start:end].lower()) == n <= len(text) * decontamination.EDIT_RATE


def test_replaced_words_and_parts_of_passages_are_found():
    dice = random.Random(3)
    prose = lambda n: " ".join("".join(dice.choices("aeioustrnl", k=dice.randint(2, 8))) for _ in range(n))
    passages = [(k, prose(70)[: 95 if k % 2 else 380].strip()) for k in range(20)]
    index = decontamination.PassageIndex(passages)
    for item, text in passages:
        words = text.split()
        longest = max(range(len(words)), key=lambda k: len(words[k]))
        replaced = " ".join([*words[:longest], "#" * len(words[longest]), *words[longest + 1 :]])
        third = len(text) // 3 if len(text) > 300 else len(text) // 12
        for quote in (replaced, text[third:], text[:-third]):
            hits = index.search(f"{prose(30)} {quote} {prose(30)}")
            assert [hit[0] for hit in hits] == [item]
    assert not any(index.search(prose(400)) for _ in range(50))


def test_common_words_alone_do_not_have_all_pieces_of_passages_counted():
    dice = random.Random(5)
    words = ["".join(dice.choices("aeioustrnl", k=dice.randint(3, 8))) for _ in range(300)]
    prose = lambda n: " ".join(dice.choices(words, k=n))
    passages = [(k, prose(40)) for k in range(60)]
    index = decontamination.PassageIndex(passages)
    counted = 0
    for item, text in passages:
        grams = decontamination.grams_of(decontamination.letters_of(prose(200)))
        every = decontamination.Grams(index.grams, index.owners, index.places)
        assert len(index.apart.shared(grams)[0]) < len(every.shared(grams)[0]) / 4
        counted += len(index._likely(grams))
        assert [hit[0] for hit in index.search(f"{prose(100)} {text} {prose(100)}")] == [item]
    assert counted < 60 * len(index.codes) / 10


def test_quick_alignment_agrees_with_the_full_one():
    dice = random.Random(4)
    cases = []
    for _ in range(700):
        n = dice.choice([20, 20, 70, 200])
        passage = "".join(dice.choices("abc", k=dice.randint(5, n)))
        window = list("".join(dice.choices("abc", k=dice.randint(0, 20))) + passage + "".join(dice.choices("abc", k=dice.randint(0, 20))))
        for _ in range(dice.randint(0, n // 4)):
            window[dice.randrange(len(window))] = dice.choice(["", "a", "b", "cc"])
        cases.append((*map(decontamination.letters_of, (passage, "".join(window))), dice.randint(0, n // 5)))
    passages, windows, most = zip(*cases)
    quick = decontamination.occur_within(passages, windows, np.array(most))
    full = [decontamination.edits_within(p, w, m) is not None or len(p) <= m for p, w, m in cases]
    assert quick.tolist() == full and 100 < sum(full) < 600


def test_every_allowed_edit_is_found_in_short_and_long_passages():
    dice = random.Random(6)
    prose = lambda n: "".join(dice.choices("aeiou strnl", k=n))
    passages = [(k, "x" + prose(size - 2) + "x") for k, size in enumerate([12, 17, 20, 25, 34, 35, 60, 79, 80, 81, 150])]
    index = decontamination.PassageIndex(passages)
    for item, text in passages:
        most = int(index.edits[item])
        for _ in range(20):
            changed = list(text)
            # Edits at equal distances leave the fewest common pieces.
            for k in range(most):
                changed[(k + 1) * len(text) // (most + 1)] = dice.choice(["#", ""])
            assert item in [hit[0] for hit in index.search(f"{prose(90)}{''.join(changed)}{prose(90)}")]


def test_contamination_of_odd_rows(spark):
    passage = "the quick brown fox jumps over the lazy dog"
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, f"so\n{passage.replace(' ', chr(10))} ends"), (3, passage), (None, passage), (4, "clean " * 9000)], "doc_id long, text string"
    ).withColumn("hit", F.lit(0)).withColumn("_text", F.lit(0))
    bench = spark.createDataFrame([(9, passage), (9, passage), (8, None), (7, "short"), (6, "")], "item_id long, text string")
    got = sorted((tuple(r) for r in decontamination.contaminated(docs, bench).collect()), key=repr)
    assert got == [(3, 9, 0, 43, 0), (3, 9, 3, 46, 0), (None, 9, 0, 43, 0)]
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, bench).collect()) == [1, 2, 4]
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


def plain_targets(sizes, weights=(5.0, 2.0, 1.0)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        shares = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, t in shares.items() if t > 3 * sizes[s]}
        if not over:
            return {s: 3.0 * sizes[s] if s in full else shares[s] for s in names}
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_taken_words(spark, seed):
    dice = random.Random(seed)
    rows = []
    for source in [None, "a", "B", "é", "z", "tiny", "empty"]:
        n = {"a": 40, "tiny": 3, "z": 3000, "empty": 2}.get(source, 400)
        rows += [(len(rows) + k, source, 0 if source == "empty" else dice.randint(1, 60)) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    mix = mixing.mix_sources(docs, F.col("size")).select("doc_id", "source", "_mix.*").collect()
    sizes, taken = {}, {}
    for r in mix:
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    want = plain_targets(sizes)
    for r in mix:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 130 for s in want), (taken, want)
    again = mixing.mix_sources(docs.repartition(5), F.col("size")).select("doc_id", "_mix.copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mix}


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "", "y")], "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns and got.where("doc_id = 1").count() >= 1
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_passages_are_maximal():
    dice = random.Random(8)

    def plain(scores, low, high):
        best = (1e-9, None)
        for i in range(low, high):
            total = 0.0
            for j in range(i, high):
                total += scores[j]
                best = max(best, (total, (i, j)), key=lambda b: b[0])
        if best[1] is None:
            return []
        i, j = best[1]
        return plain(scores, low, i) + [(i, j, pytest.approx(best[0]))] + plain(scores, j + 1, high)

    for _ in range(300):
        n, gap = dice.randint(1, 25), dice.uniform(0.1, 3)
        hits = [(i, dice.uniform(0.1, 5)) for i in range(n) if dice.random() < 0.4]
        scores = [dict(hits).get(i, -gap) for i in range(n)]
        assert toxicity.passages(hits, gap) == plain(scores, 0, n)


def test_toxicity_on_held_out_documents(spark, sf_mid):
    docs, labels = spark.read.parquet(f"{sf_mid}/documents.parquet"), spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = toxicity.toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_toxicity_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a"), (2, ""), (3, "w " * 50_000)], "doc_id long, text string").withColumn("score", F.lit(1))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score < 0.7 and r.predicted == 0 for r in rows)
    assert toxicity.without_toxic(docs.limit(0), labels).columns == docs.columns
