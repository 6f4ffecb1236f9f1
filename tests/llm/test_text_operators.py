"""Language labels, secrets, quality, subword pieces and text probabilities."""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import language_crf, lattice_lm, piece_scan, quality_rules, secret_scan
from orderlake.llm.lattice import piece_bytes, read_vocabulary
from orderlake.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_word_probabilities_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    emit, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    begins = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    expected = np.zeros((7, 3))
    for labels in itertools.product(range(3), repeat=7):
        total = sum(emit[i, y] for i, y in enumerate(labels))
        total += sum(moves[labels[i - 1], labels[i]] for i in range(1, 7) if not begins[i])
        for i, y in enumerate(labels):
            expected[i, y] += math.exp(total)
    found = language_crf.posteriors(emit, moves, begins)
    assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True))


def test_languages_of_unseen_and_odd_texts(documents):
    rng = random.Random(2)
    stems = {"aa": ["kol", "mik", "tak"], "bb": ["zeva", "ruva", "niva"]}

    def text(lang, n):
        return " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(n))

    model = language_crf.fit([text(x, 80) for x in "aa bb".split() * 20], ["aa", "bb"] * 20)
    texts = [text("aa", 30), text("bb", 30), text("aa", 30) + " " + text("bb", 5), None, "", "12 .. 7", "Kol", "12 — 34 €", "“12”", "12 kol"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_crf.label_languages(documents(texts), model).collect()}
    assert [got[i][0] for i in range(10)] == ["aa", "bb", "aa", "und", "und", "und", "aa", "und", "und", "aa"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[2][1] < got[0][1]
    nothing = language_crf.train(documents(["x"]).selectExpr("*", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language_crf.label_languages(documents(texts), nothing).collect()} == {"und"}


def test_labelling_many_texts_takes_little_memory():
    model = language_crf.fit(["kol mik tak", "zeva ruva niva"] * 5, ["aa", "bb"] * 5)
    texts = pa.array([" ".join(f"kol{i} mik{j}" for j in range(1000)) for i in range(400)])
    tracemalloc.start()
    for a, b in slices(texts):
        language_crf.predict(texts[a:b], model)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_a_language_is_learned_from_whole_texts_without_copies(spark, monkeypatch):
    taken = {}
    monkeypatch.setattr(language_crf, "fit", lambda texts, labels: taken.update(texts=texts, labels=labels))
    long = "start " * 3000 + "middle " * 3000 + "end " * 3000
    rows = [(long, "aa")] + [("one copied text", "aa")] * 500 + [(f"text {i}", "bb") for i in range(3000)] + [(None, "bb"), ("x", None)]
    language_crf.train(spark.createDataFrame(rows, "text string, lang string").repartition(4), per_language=300)
    assert taken["labels"].count("aa") == 2 and 200 < taken["labels"].count("bb") < 400
    passages = next(t for t in taken["texts"] if "start" in t)
    assert "middle" in passages and "end" in passages and len(passages) < 8_100
    language_crf.train(spark.createDataFrame([], "text string, lang string"))
    assert taken["texts"] == []


# Made-up credentials that no service has issued.
SECRETS = [
    None, "", "nothing here", "password = 'abcdef' and token:ab", "AKIA" + "Z" * 16 + " AKIASHORT", "0123456789abcdef" * 2,
    "é secret:\x20\x20" + "q" * 900, "x" * 511 + "AKIA" + "B" * 40, "api_key=token=abcdef", "deed " * 300, "ghp_" + "a1" * 20,
]


# The rules as plain expressions, with the group whose length counts.
PLAIN_RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "repository": (r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 0),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "payment": (r"[rs]k_live_[A-Za-z0-9]{24,}", 0, 0),
    "webtoken": (r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
    "keyfile": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
}


def plain_spans(text):
    found = [
        (m.start(), k, kind, m.end())
        for k, (kind, (pattern, group, least)) in enumerate(PLAIN_RULES.items())
        for m in re.finditer(pattern, text or "", re.ASCII)
        if m.end(group) - m.start(group) >= least
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_spans_equal_those_of_plain_expressions(documents):
    rng = random.Random(5)
    pieces = [
        "token", "PassWord", "api_key", "apikey", "=", ":", " ", "  ", "'", '"', "abcdef", "ab12", "0f" * 11, "0f" * 13, "AKIA", "Z9" * 9, "ghp_", "a1" * 18,
        "xoxb-", "-", "sk_live_", "eyJ", "eyJhb", ".", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "é", "\n", "日本",
    ]
    texts = [*SECRETS, "eyJ" * 20_000, "0f" * 20_000, "-----BEGIN " * 3_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(1500)]
    report = {r.doc_id: r for r in secret_scan.secret_report(documents(texts)).collect()}
    assert len(report) == len(texts)
    for i, text in enumerate(texts):
        assert report[i].spans == plain_spans(text), text
    assert (report[3].n_assign, report[4].n_access, report[5].n_hex) == (1, 1, 1)
    assert report[3].spans == "assign:0:18" and report[0].spans == ""
    assert all(any(f"{kind}:" in r.spans for r in report.values()) for kind in PLAIN_RULES)


def test_masked_texts_keep_everything_else(documents):
    docs = documents(SECRETS)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[3] == "[assign]' and token:ab" and masked[0] is None and masked[2] == SECRETS[2]
    assert secret_scan.mask_secrets(docs).schema == docs.schema


def test_text_statistics_equal_plain_counts(documents):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "a b", "a b c a b c", "x x x x x", "# $\n# $\n\t\n #"]
    texts += [" ".join(rng.choice("ab c# de\n").strip("\t") or "\n" for _ in range(rng.randrange(200))) for _ in range(25)]
    got = {r.doc_id: r for r in quality_rules.text_statistics(documents(texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert got[i].n_words == len(words) and got[i].word_chars == sum(map(len, words))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_repeat_words == len(covered)


def test_quality_keeps_clean_texts_and_works_without_labels(spark, documents):
    rng = random.Random(4)
    clean = [" ".join(rng.choice(["the", "cat", "saw", "a", "small", "house", "near", "old", "trees", "and", "rivers"]) for _ in range(70)) for _ in range(60)]
    junk = [" ".join(rng.choice("qwxz") + str(rng.randrange(10**6)) for _ in range(70)) for _ in range(20)]
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(clean + junk), labels).collect()}
    assert not any(rows[i].kept for i in range(60, 80))
    assert all(rows[i].kept for i in range(60) if not rows[i].base_failed and i < 40 and i % 2 == 0)
    free = quality_rules.judge_quality(documents(clean), labels.limit(0)).collect()
    assert all(r.kept == (not r.base_failed) for r in free)


def test_every_trusted_text_counts_for_the_threshold(spark, documents):
    rng = random.Random(5)

    def text(letters):
        return " ".join(rng.choice(letters) + str(rng.randrange(30)) for _ in range(80))

    # Each of the first four is trusted in turn, though most texts like it are not.
    texts = [text("xyz") for _ in range(30)] + [text("abc") for _ in range(40)]
    for odd in (0, 1, 2, 3):
        labels = spark.createDataFrame([(i, 1) for i in [odd, *range(30, 70)]], "doc_id long, quality int")
        rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(texts), labels, lost=0.0).collect()}
        assert not rows[odd].base_failed and rows[odd].kept


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


TEXTS = ["the cat  sat", "", None, "é汉 x\n\ny  ", "abcdefghij" * 30 + " " + "hello" * 20, "a", "   ", "don't\tstop"]


@pytest.mark.parametrize("chunk", [40, 50_000])
def test_pieces_have_the_best_sum_and_give_the_text_back(documents, vocabulary, chunk):
    weight = dict(zip(vocabulary.ids.tolist(), vocabulary.weights.tolist()))
    known = {piece: weight[i] for i, piece in enumerate(piece_bytes()) if i in weight}
    parts = piece_scan.encode_texts(documents(TEXTS), vocabulary, piece_bytes(), chunk)
    ids = {}
    for r in sorted(parts.collect(), key=lambda r: (r.doc_id, r.part)):
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for i, text in enumerate(TEXTS):
        raw = ("▁" + text.replace(" ", "▁")).encode() if text else b""
        best = [0.0] + [-math.inf] * len(raw)
        for b in range(1, len(raw) + 1):
            best[b] = max(best[a] + known[raw[a:b]] for a in range(max(0, b - vocabulary.longest), b) if raw[a:b] in known)
        assert sum(weight[k] for k in ids[i]) == pytest.approx(best[-1])
    assert all(r.exact for r in parts.collect())
    decoded = {r.doc_id: r.text for r in piece_scan.decode_parts(parts.union(parts), piece_bytes()).collect()}
    assert [decoded[i] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]


def test_texts_that_decode_to_others_are_told(documents, vocabulary):
    rows = documents(["a b", "a▁b", "long▁" * 30, ""])
    parts = piece_scan.encode_texts(rows, vocabulary, piece_bytes(), 40)
    assert {(r.doc_id, r.exact) for r in parts.collect()} == {(0, True), (1, False), (2, False), (3, True)}
    assert parts.limit(0).count() == 0 and piece_scan.encode_texts(rows.limit(0), vocabulary, piece_bytes()).count() == 0
    wrong = [b"?" + p for p in piece_bytes()]
    assert {r.exact for r in piece_scan.encode_texts(rows.where("text != ''"), vocabulary, wrong).collect()} == {False}


def test_scores_equal_plain_counts_and_all_cuttings(spark, documents, vocabulary):
    texts = ["the cat the Cat", "a dog", None, "", "the unseen", "cat " * 50]
    docs = documents(texts).selectExpr("*", "doc_id = 4 as held_out")
    rows = {r.doc_id: r for r in lattice_lm.score_texts(docs, vocabulary, passes=0).collect()}
    tokens = [[*(w.lower() for w in WORD.findall(t or "")), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i != 4 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    table = piece_bytes()
    weights = {table[i]: w for i, w in zip(vocabulary.ids, vocabulary.weights)}
    for i, words in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        likely = math.exp(vocabulary.end)
        log10 = math.log10(likely)
        for word in words[:-1]:
            raw = ("▁" + word).encode()
            ways = [1.0] + [0.0] * len(raw)
            for b in range(1, len(raw) + 1):
                ways[b] = sum(ways[a] * math.exp(weights[raw[a:b]]) for a in range(b) if raw[a:b] in weights)
            log10 += math.log10(ways[-1])
        assert rows[i].score == pytest.approx(log10)


def test_training_raises_the_probability_of_like_texts(documents, vocabulary):
    docs = documents(["the cat sat on the mat"] * 30).selectExpr("*", "doc_id < 5 as held_out")
    before, after = (sum(r.score for r in lattice_lm.score_texts(docs, vocabulary, passes=n).collect() if r.held_out) for n in (0, 2))
    assert after > before
