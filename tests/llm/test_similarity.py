"""Near duplicates and repeated passages, against brute force on made-up texts."""

import random
import re
from itertools import combinations

from orderlake.llm import ngram_jaccard
from orderlake.llm.ngram_jaccard import similar_documents
from orderlake.llm.paragraph_dedup import _similar_nodes, repeated_passages, without_repeats

WORDS = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "an", "en")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def test_components_equal_brute_force(documents):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one two", "One  two", "one", "a b c d e", "a b c d e f"]
    for size in (6, 9, 17, 40, 150):
        base = prose(rng, size).split()
        for changes in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = "changed" + rng.choice(WORDS)
            texts.append(" ".join(copy[rng.randrange(2) :]))
    got = sorted(tuple(r) for r in similar_documents(documents(texts)).collect())
    assert got == components(texts)


def test_large_family_and_no_rows(documents):
    rng = random.Random(6)
    base = prose(rng, 120).split()
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(120)] = rng.choice(WORDS) + "x"
        texts.append(" ".join(copy))
    got = sorted(tuple(r) for r in similar_documents(documents(texts)).collect())
    assert got == components(texts)
    assert similar_documents(documents(["x"]).limit(0)).count() == 0


def test_families_in_many_blocks_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK_SETS", 7)
    rng = random.Random(8)
    shared, texts = prose(rng, 90), []
    for _ in range(16):  # one long passage in common, then pairs and triples that are alike
        own = prose(rng, 60).split()
        for copy in range(rng.choice((2, 3))):
            texts.append(f"{shared} {' '.join(own[copy * 2 :])}")
    rng.shuffle(texts)
    want = components(texts)
    assert len({c for _, _, c in want}) == 16
    assert sorted(tuple(r) for r in similar_documents(documents(texts)).collect()) == want


def test_repeated_ids_and_null_ids_keep_every_row(documents):
    rows = documents(["a b c d e f", "a b c d e f", "other words", None], ids=[3, 3, None, 4])
    assert similar_documents(rows).count() == 4


def test_passages_inside_lines_are_found_and_cut(documents):
    rng = random.Random(8)
    passage = prose(rng, 80)
    own = [prose(rng, 60) for _ in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{own[3]} {passage}", own[4], own[5] + "\n" + own[5], None, ""]
    spans = repeated_passages(documents(texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in spans} == {(1, 0)}
    found = texts[1][min(r.start for r in spans) : max(r.end for r in spans)]
    assert found.strip() in passage and len(found.split()) >= 50
    cut = {r.doc_id: r.text for r in without_repeats(documents(texts)).collect()}
    assert {i: cut[i] for i in (0, 2, 3, 4, 5)} == {i: texts[i] for i in (0, 2, 3, 4, 5)}
    assert cut[1] == texts[1].replace(found, "")


def test_whole_copies_go_and_positions_count_characters(documents):
    rng = random.Random(9)
    text = " ".join(w + "é漢" for w in prose(rng, 70).split())
    kept = without_repeats(documents([text, text, "é " + text])).collect()
    assert {r.doc_id: r.text for r in kept}[0] == text
    assert 1 not in {r.doc_id for r in kept}
    assert repeated_passages(documents(["x"]).limit(0)).count() == 0


def test_similar_paragraphs_join_under_an_unlike_pivot(spark):
    sets = {1: [0, *range(10, 18)], 2: [0, *range(20, 28)], 3: [0, *range(21, 29)], 4: [0, *range(30, 38)], 5: [0, *range(11, 19)], 6: [0, *range(12, 20)]}
    table = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>")
    pairs = spark.createDataFrame([(n, 1) for n in sets if n > 1], "node long, pivot long")
    found = {r.node: r.component for r in _similar_nodes(pairs, table, 75).collect()}
    assert found == {1: 1, 5: 1, 6: 1, 2: 2, 3: 2}


def test_short_passages_with_changed_words_are_found_to_their_ends(documents):
    rng = random.Random(11)
    texts, want = [], {}
    for i in range(60):
        passage = prose(rng, 51).split()
        changed = passage[:25] + ["changed"] * (i % 2) + passage[25 + i % 2 :]
        texts += [f"{prose(rng, 30)} {' '.join(passage)} {prose(rng, 30)}", f"{prose(rng, 30)} {' '.join(changed)} {prose(rng, 30)}"]
        want[2 * i + 1] = " ".join(changed)
    found = {r.doc_id: (texts[r.doc_id][r.start : r.end], r.words) for r in repeated_passages(documents(texts)).collect()}
    # A paragraph at an end may be alike in spite of a few words of its own.
    whole = [i for i, passage in want.items() if i in found and passage in found[i][0] and found[i][1] <= 57]
    assert len(whole) >= 57, {i: found.get(i) for i in want if i not in whole}


def test_large_sets_around_the_threshold_equal_brute_force(documents):
    rng, texts = random.Random(12), []
    for size in (185, 250, 262, 340, 900, 3000):
        base = prose(rng, size).split()
        for share in (0, 5, 6, 7):  # a changed word changes five shingles
            copy = list(base)
            for at in rng.sample(range(5, size), size * share // 200):
                copy[at] = "changed" + rng.choice(WORDS)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: size * 76 // 100]))
    texts.append(texts[-1] + " end")
    rows = documents([*texts, texts[3], texts[3] + " x"], ids=[*range(len(texts)), None, None])
    got = sorted(tuple(r) for r in similar_documents(rows).collect() if r.doc_id is not None)
    assert got == components(texts)
