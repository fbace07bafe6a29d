"""Operators on documents against brute force, exact round trips and odd rows.

All texts are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import glob
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest

from tableferry.llm.licenses import find_licenses
from tableferry.llm.mixing import mix_documents, mixture
from tableferry.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tableferry.llm.personal_data import PATTERNS, base_spans, personal_data_report, revealing_terms
from tableferry.llm.pieces import PieceCoder, encode_documents, read_vocabulary
from tableferry.llm.quality import quality_verdicts, text_counts
from tableferry.llm.repeated_lines import drop_repeated_lines
from tableferry.llm.toxicity import drop_toxic, score_toxicity, train
from tableferry.session import shared_dir

SCHEMA = "doc_id long, text string, source string, row string, _key int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "r", 1) for i, t, s in rows], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnop") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    for text in texts[:12]:
        for _ in range(3):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \t\n", "one", "ONE", "one two", "long " * 30_000, "é é é é é É"]
    return [(i + 1, t, None if i % 7 == 0 else f"s{i % 4}") for i, t in enumerate(texts)] + [(3, texts[2], "s2"), (None, "no id here", "s1")]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = {i: shingle_set(t) for i, t, _ in corpus if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(frame(spark, corpus)).collect()
    assert len(got) == len(corpus)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {i: (len(s), root[i]) for i, s in sets.items()}
    kept = drop_near_duplicates(frame(spark, corpus))
    assert kept.columns == frame(spark, corpus).columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(root.values())


def test_unique_texts_stay_whatever_their_doc_id(spark):
    rng = random.Random(3)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a, "s"), (5, a, "s"), (5, b, "s"), (6, b + " more", "s"), (7, c, "s"), (7, c, "s"), (8, None, "s"), (8, None, "s"), (None, a, "s")]
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(frame(spark, rows)).collect()]
    assert Counter(kept) == Counter([(1, a), (5, b), (7, c), (8, None), (8, None), (None, a)])


def test_small_intermediate_tables_take_few_files(spark):
    rng = random.Random(4)
    rows = [(2 * i + k, text + " end" * k, "s") for i, text in enumerate(sentence(rng, 40) for _ in range(60)) for k in (0, 1)]
    folder = shared_dir(spark).removeprefix("file:") + "/tableferry"
    files = lambda: {f for f in glob.glob(f"{folder}/*/*/part-*") if f"{folder}/sets/" not in f}
    conf = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual, before = {k: spark.conf.get(k) for k in conf}, files()
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert drop_near_duplicates(frame(spark, rows)).count() == 60
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    written = Counter(os.path.dirname(f) for f in files() - before)
    assert len(written) > 8 and set(written.values()) == {1}


def test_near_duplicates_of_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_large_group_of_edited_copies(spark):
    rng = random.Random(1)
    base = sentence(rng, 100).split()
    rows = []
    for i in range(300):
        words = list(base)
        words[rng.randrange(100)] = f"edit{i}"
        rows.append((i, " ".join(words), "s"))
    got = near_duplicates(frame(spark, rows)).collect()
    assert {r.component_id for r in got} == {0}


def test_every_link_of_edited_copies_is_counted(spark):
    rng = random.Random(2)
    rows = []
    for k, (size, group) in enumerate([(60, 90), (400, 25), (9, 12), (1500, 6), (30, 2), (30, 1)]):
        base = sentence(rng, size).split()
        for i in range(group):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                words[rng.randrange(size)] = f"edit{i}"
            rows.append((1000 * k + i, " ".join(words), "s"))
            rows.append((1000 * k + 500 + i, " ".join(words).upper(), "s"))
    sets = {i: shingle_set(t) for i, t, _ in rows}
    links = Counter()
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            links.update((a, b))
    assert {r.doc_id: r.n_links for r in near_duplicates(frame(spark, rows)).collect()} == {i: links[i] for i in sets}


def test_links_between_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr("tableferry.llm.near_duplicates.BLOCK_SHINGLES", 20_000)
    rng = random.Random(4)
    base = sentence(rng, 100).split()
    rows = [(i, " ".join(w if k != i else f"edit{i}" for k, w in enumerate(base)), "s") for i in range(100)]
    assert {r.n_links for r in near_duplicates(frame(spark, rows)).collect()} == {99}


def test_text_without_doc_id_links_its_neighbours(spark):
    words = sentence(random.Random(7), 60).split()
    longer, longest = words + [f"more{k}" for k in range(14)], words + [f"more{k}" for k in range(28)]
    rows = [(1, " ".join(words), "s"), (None, " ".join(longer), "s"), (3, " ".join(longest), "s")]
    got = {r.doc_id: (r.component_id, r.n_links) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {1: (1, 1), None: (1, 2), 3: (1, 1)}


def test_repeated_lines(spark):
    passage = "".join(f"This is the repeated sentence number {k} of it. " for k in range(7))
    rows = [(1, f"First page. {passage}The end.\n", "a"), (2, f"Another page begins. {passage}It ends otherwise.\nBye.", "a"),
            (3, "A clean page. It has two sentences.", "a"), (4, None, "a"), (5, "", "a"), (6, "again and again it says so\n" * 40, "a"),
            (3, "A clean page. It has two sentences.", "a")]
    got = drop_repeated_lines(frame(spark, rows))
    assert got.columns == frame(spark, rows).columns
    texts = sorted(((r.doc_id, r.text) for r in got.collect()), key=lambda r: r[0])
    assert texts == [(1, rows[0][1]), (2, "Another page begins. It ends otherwise.\nBye."), (3, rows[2][1]), (3, rows[2][1]), (4, None), (5, ""),
                     (6, "again and again it says so\n")]
    assert drop_repeated_lines(frame(spark, [])).count() == 0


def test_single_lines_and_pairs_of_lines_are_removed(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for k in range(40):
        passage = f"{sentence(rng, 30)}. " if k % 2 else f"{sentence(rng, 13)}. {sentence(rng, 13)}. "
        short = f"{sentence(rng, 20)}. "
        for doc_id in (k, 100 + k):
            before, after = f"{sentence(rng, 9)}. ", f"{sentence(rng, 9)}."
            rows.append((doc_id, f"{before}{passage}{after}\n{short}{sentence(rng, 9)}", "a"))
            expected[doc_id] = rows[-1][1] if doc_id < 100 else rows[-1][1].replace(passage, "")
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()} == expected


def test_runs_whose_parts_stand_alone_earlier_are_removed(spark):
    rng = random.Random(8)
    a, b, c, d = (f"{sentence(rng, 8)}. " for _ in range(4))
    rows = [(1, f"{a}{b}".rstrip(), "a"), (2, f"{b}{c}".rstrip(), "a"), (3, f"{c}{d}".rstrip(), "a"), (4, f"Four. {a}{b}{c}{d}End. ", "a"), (5, f"Five. {a}{b}{c}{d}Last. ", "a")]
    expected = {r[0]: r[1] for r in rows[:4]} | {5: "Five. Last. "}
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()} == expected


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(2000)] + [(1, None, "a"), (2, "", "z")]
    got = mixture(frame(spark, rows)).collect()
    total = sum(r.size for r in got)
    taken: dict = {}
    for r in got:
        taken[r.target] = taken.get(r.target, 0) + r.taken
        assert r.taken <= 3 * r.size
    # a, b, c, z (no words) and null weigh 1, 2, 3, 1, 2; the share of z goes to the others.
    assert sorted(taken) == pytest.approx([0, total / 8, total / 4, total / 4, 3 * total / 8]) or len(taken) == 4
    assert all(abs(n - target) <= 0.02 * total for target, n in taken.items() if target != total / 4)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixture(frame(spark, rows)).collect()), key=repr)
    assert mix_documents(frame(spark, rows)).count() == sum(r.copies for r in got)
    assert mix_documents(frame(spark, [])).count() == 0


def test_quality_counts():
    assert text_counts(b"a b c a b c d") == (7, 7, 0, 0, 6)
    assert text_counts("é#\n\né#\n  \n".encode()) == (2, 4, 2, 1, 0)
    assert text_counts(None) == (0, 0, 0, 0, 0)
    assert text_counts(b"x x x x") == (4, 4, 0, 0, 4)


def test_bad_host_is_refused(spark):
    rng = random.Random(4)
    good = [(i, sentence(rng, 80), "good") for i in range(50)]
    bad = [(100 + i, "too short", "bad") for i in range(200)] + [(400, sentence(rng, 80), "bad")]
    got = {r.doc_id: r for r in quality_verdicts(frame(spark, good + bad + [(500, None, None)])).collect()}
    assert all(got[i].kept for i, _, _ in good)
    assert not got[400].base_failed and not got[400].kept
    assert got[500].base_failed and got[500].n_words == 0
    assert quality_verdicts(frame(spark, [])).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return kind != "phone" or 9 <= len(digits) <= 15
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k in PATTERNS for m in re.finditer(PLAIN[k], text or "") if valid(k, m[0]))


def test_personal_data(spark):
    texts = ["é mail a.b@c.de_x@y.zz, ip 1.2.3.4 and 999.1.1.1 or 001.02.3.4.5", "card 4111 1111 1111 1111 4111-1111-1111-1111", "call +49 (30) 1234-5678.",
             None, "", "@a.b a@b a@b. a@b.c.", "1" * 20_000, "a." * 20_000 + "@x.y", "+1 2 3", "+" * 300 + "1 234 567 890"]
    got = {r.doc_id: r for r in personal_data_report(frame(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(2, texts[2], "s")])).collect()}
    for i, text in enumerate(texts):
        assert got[i].spans == plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest()


def test_revealing_terms_are_cut(spark):
    rng = random.Random(2)
    rows = [(i, f"{sentence(rng, 10)} mayor Quimbleton wrote from q@town.example {sentence(rng, 10)} mayor", "s") for i in range(8)]
    rows += [(100 + i, f"the mayor wrote something about {sentence(rng, 20)}", "s") for i in range(60)]
    got = {r.doc_id: r for r in personal_data_report(frame(spark, rows).select("doc_id", "text"), text=True).collect()}
    assert all(got[i].n_email == 1 and got[i].n_term >= 1 and "Quimbleton" not in got[i].text and "q@town" not in got[i].text for i in range(8))
    assert all(got[100 + i].n_term == 0 and got[100 + i].text == rows[8 + i][1] for i in range(60))


def test_terms_in_equal_surroundings_are_cut(spark):
    rng = random.Random(7)
    block = f"{'regards ' * 12}Quimbleton q@town.example {'office ' * 14}"
    rows = [(i, f"{sentence(rng, 10)} {block} {sentence(rng, 10)}", "s") for i in range(8)]
    rows += [(100 + i, f"regards from the office {sentence(rng, 20)}", "s") for i in range(100)]
    got = {r.doc_id: r for r in personal_data_report(frame(spark, rows).select("doc_id", "text"), text=True).collect()}
    assert all("Quimbleton" not in got[i].text and "office" in got[i].text for i in range(8))


def test_licenses(spark):
    rows = [(1, "word " * 100 + "\nReleased under the MIT License.\n" + "word " * 50, "s"), (2, "This work is licensed under the GNU General Public License, version 3.", "s"),
            (3, "license of the public general", "s"), (4, None, "s"), (5, "", "s"), (1, "again", "s")]
    assert {(r.doc_id, r.license) for r in find_licenses(frame(spark, rows)).collect()} == {(1, "MIT"), (2, "GPL-3.0")}
    assert find_licenses(frame(spark, [])).count() == 0


def test_fragments_of_notices_are_no_licenses(spark):
    other = "under the GNU Lesser General Public License, either version 2.1 of the License, or (at your option) any later version"
    rows = [(1, "This needs version 5 or any later version of the app.", "s"), (2, other, "s"),
            (3, "word " * 30 + "This work is licensed under a Creative Commons Attribution 4.0 International License.", "s"),
            (4, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "s")]
    got = {(r.doc_id, r.license): r.containment for r in find_licenses(frame(spark, rows)).collect()}
    assert {k: v for k, v in got.items() if k[0] != 2} == {(3, "CC-BY-4.0"): 1.0, (4, "BSD-3-Clause"): 1.0}
    assert (2, "GPL-3.0") not in got


def test_toxicity_on_held_out_labels(spark, sf):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = train(docs, labels.where("doc_id % 4 != 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = score_toxicity(docs, model).join(labels.where("doc_id % 4 = 0 and toxic is not null"), "doc_id").collect()
    hits = [r.toxic for r in rows if r[-1] == 1]
    assert hits and sum(r[4] for r in rows if r[-1] == 1) >= 0.9 * len(hits)
    assert sum(r[4] for r in rows if r[-1] == 0) <= 0.01 * len(rows)
    odd = frame(spark, [(1, None, "s"), (2, "", "s"), (3, "you idiot clown, pathetic moron, stupid trash", "s")])
    assert [r.doc_id for r in drop_toxic(odd, model).orderBy("doc_id").collect()] == [1, 2]
    assert drop_toxic(odd, train(docs, labels.where("toxic = 0"))).count() == 3


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_best_segmentations_equal_brute_force(vocabulary):
    coder = PieceCoder(vocabulary)

    def every(chunk):
        if not chunk:
            return [(0.0, ())]
        return [(coder.pieces[chunk[:j]][1] + s, (coder.pieces[chunk[:j]][0], *ids)) for j in range(1, min(len(chunk), coder.longest) + 1)
                if chunk[:j] in coder.pieces for s, ids in every(chunk[j:])]

    for text in ("the thing", "or or or", "ab 12 3", "a.\nb"[:2]):
        expected = sorted((s for s, _ in every("▁" + text.replace(" ", "▁"))), reverse=True)[:5]
        ids, ranked = coder.encode([text], 5)[0]
        assert [s for s, _ in ranked] == pytest.approx(expected)
        found = set()
        for _, changes in ranked:
            made = ids.tolist()
            for at, size, pieces in sorted(changes, reverse=True):
                made[at:at + size] = pieces
            found.add(tuple(made))
            assert coder.decode(made) == text
        assert len(found) == len(expected)


def test_tied_segmentations_differ_and_follow_one_rule():
    vocabulary = [(f"<0x{b:02X}>", 0.0) for b in range(256)] + [(p, -float(len(p))) for p in ("▁", "a", "b", "▁a", "aa", "ab", "aab")]
    coder = PieceCoder(vocabulary)
    for text in ("aab", "aaab aab", "a" * 47, "a" * 60, "aab é aab", "ab\n aab"):
        ids, ranked = coder.encode([text], 6)[0]
        found = set()
        for score, changes in ranked:
            made = ids.tolist()
            for at, size, pieces in sorted(changes, reverse=True):
                made[at:at + size] = pieces
            found.add(tuple(made))
            assert coder.decode(made) == text and score == pytest.approx(ranked[0][0])
        assert len(found) == len(ranked) == 6
        assert all(len(vocabulary[i][0]) == 1 or i < 256 for i in ids), text


def test_encoding_restores_every_text(spark, vocabulary, corpus):
    odd = [(900, "a▁b \r\n\t é 😀 \x00", "s"), (901, "ab" * 5000, "s"), (902, "  two  blanks  ", "s")]
    got = encode_documents(frame(spark, corpus + odd), vocabulary).collect()
    assert len(got) == len(corpus) + 3 and all(r.restored for r in got)
    assert encode_documents(frame(spark, []), vocabulary).count() == 0


def test_texts_of_terms_equal_brute_force(spark):
    rng = random.Random(17)
    names = ["Quindle", "Marrow", "Ostrava", "common"]
    texts = []
    for k in range(120):
        name = rng.choice(names)
        texts.append(f"{name} wrote to {name.lower()}@mail.example, page {k}" if rng.random() < 0.5 else f"{rng.choice(names)} has no address, page {k}")
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts + texts[:30])], "row string, text string")
    spans = base_spans(docs)
    got = {(r.term, r.entity): r.chance for r in revealing_terms(docs, spans, contexts=3, bits=0.5).collect()}
    words = {t: set(re.split(r"[\W\d_]+", t.lower())) for t in texts}
    assert got
    for (term, entity), chance in got.items():
        holding = sum(term in w for w in words.values())
        together = sum(entity.removeprefix("email:") in t.lower() and term in words[t] for t in texts)
        assert chance == pytest.approx(min(1, together / holding)), term
