"""Near-duplicates, repeated lines and benchmark passages against brute force."""

import random

from pyspark.sql import functions as F

from tidemark.llm import decontamination, near_duplicates
from tidemark.llm.components import connected_components

WORDS = [a + b for a in "bcdfglmnprst" for b in ("an", "el", "ion", "ou", "ar", "ist")]


def _reach(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == _reach({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark):
    rng, texts = random.Random(1), []
    for _ in range(40):
        base = rng.choices(WORDS, k=rng.randint(3, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "ONE  two"), (905, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clashing"))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _reach(sets, linked)
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_documents_with_a_common_template_are_found(spark):
    # Unrelated documents share 72% of their shingles, those of a pair 76%.
    template, own = " ".join(f"t{i}" for i in range(200)), 38
    rows = []
    for i in range(1200):
        common = [f"c{i % 600}x{k}" for k in range(6)]
        rows.append((i, " ".join([template, *common, *(f"d{i}x{k}" for k in range(own - len(common)))])))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 600 for i in range(1200)}


def test_passages_with_edits_are_found_and_others_left(spark):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(WORDS, k=40))) for i in range(20)] + [(99, None), (98, "short")]

    def edited(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        return text

    rows, expected = [(900, None), (901, ""), (902, "short")], set()
    for i in range(60):
        filler = [" ".join(rng.choices(WORDS, k=30)) for _ in range(2)]
        item = i % 20
        passage = edited(items[item][1], i % 6) if i < 50 else edited(items[item][1], 90)
        rows.append((i, f"é {filler[0]} {passage.upper() if i % 3 else passage}\n{filler[1]}"))
        if i < 50:
            expected.add((i, item))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    for r in found:
        passage = dict(rows)[r.doc_id][r.start : r.end].lower()
        assert r.edits <= 5 and passage[20:40] in dict(rows)[r.doc_id].lower() and abs(len(passage) - len(items[r.item_id][1])) <= 6
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def _typos(rng, words, count):
    """``words`` with one letter changed in ``count`` of them."""
    words = list(words)
    for i in rng.sample(range(len(words)), count):
        at = rng.randrange(len(words[i]))
        words[i] = words[i][:at] + rng.choice("bcdfgklmptz") + words[i][at + 1 :]
    return words


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]
