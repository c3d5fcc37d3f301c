"""Text jobs against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
import textwrap
import time
import zlib

import numpy as np
import pytest
import xxhash

from wrenchbay.llm import byte_pairs, language, licences, near_text, packing, personal_data, quality, secret_scan
from wrenchbay.llm.merges import MergeTable, merge_one, merge_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests: odd texts that every job must take.
ODD = [None, "", " ", "\n\n", "word", "same same", "same same", "é ß 漢字 \U0001f600", "x" * 30_000, "a b " * 5_000]


def _docs(spark, texts, langs=None, extra=False):
    rows = [(i, t, langs[i] if langs else None, f"s{i % 3}", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "'x' AS score", "1 AS bits", "2 AS quality") if extra else df


def _prose(words, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def test_merges_equal_one_by_one_merging():
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257, b"aa": 258, b"bc": 259, b"aab": 260, b"ca": 261}
    table = MergeTable(ranks)
    pick = random.Random(1)
    words = [bytes(pick.choice(b"abcd") for _ in range(pick.randint(1, 12))) for _ in range(3000)]
    assert merge_words(words, table) == [np.array(merge_one(w, table), dtype="<u4").tobytes() for w in words]


def test_byte_pairs_equal_tiktoken_and_round_trip(spark):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    texts = [*ODD, "it's 'll  don't", "a \n b\n  c", "tail ", "1²½ ab\t \tc", "!!!  ...", "<|endoftext|>"]
    rows = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(_docs(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, dtype="<u4").tolist() == expected.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert byte_pairs.encoding_digests(_docs(spark, []), path).count() == 0


def test_encoder_keeps_its_memory_small_and_its_ids_right(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_CACHE", 60)
    monkeypatch.setattr(byte_pairs, "_TEXTS", 5)
    ranks = {bytes([i]): i for i in range(256)} | {b" a": 256, b"ab": 257, b" ab": 258, b"ba": 259}
    pick = random.Random(4)
    texts = [" ".join("".join(pick.choice("abé") for _ in range(pick.randrange(6))) for _ in range(12)) for _ in range(100)]
    encoder = byte_pairs.TextEncoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        words = [w.encode() for w in encoder.split(text)]
        assert np.frombuffer(ids, dtype="<u4").tolist() == [i for w in words for i in ([ranks[w]] if w in ranks else merge_one(w, encoder.table))]
    assert len(encoder.numbers) == len(encoder.known) <= 60 + 5 * 12


def test_language_on_held_out_texts(spark):
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["kva", "zhe", "tri"], "cc": ["où", "être", "ça"]}
    texts = [_prose(words[k], 12, i) for i in range(60) for k in words]
    langs = [k for _ in range(60) for k in words]
    rows = language.predict_languages(_docs(spark, texts + ODD, langs + [None] * len(ODD), extra=True)).collect()
    got = {r.doc_id: r for r in rows}
    held = [i for i in range(len(texts)) if got[i].held_out]
    assert held and all(got[i].lang_pred == langs[i] for i in held)
    for i in range(4):
        assert (got[len(texts) + i].lang_pred, got[len(texts) + i].score) == ("und", 0.0)
    unlabelled = language.predict_languages(_docs(spark, ["some text"])).collect()
    assert unlabelled[0].lang_pred == "und"
    assert language.keep_known_languages(_docs(spark, texts + ODD[:4], langs + [None] * 4)).count() == len(texts)


def _repeated_words(words, size=8):
    windows = [tuple(words[i: i + size]) for i in range(len(words) - size + 1)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + size)})


def test_repeated_windows_equal_brute_force():
    pick = random.Random(3)
    for n in (0, 7, 8, 9, 40, 120):
        for letters in (b"a", b"ab", b"abcdefghijk"):
            words = [bytes([pick.choice(letters)]) for _ in range(n)]
            assert quality.repeated_window_words(words + words[:10]) == _repeated_words(words + words[:10])


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [". ".join(_prose(["alpha", "beta", "gamma", "delta", "rho", "tau"], 9, 10 * i + k) for k in range(4)) + "." for i in range(80)]
    bad = ["\n".join(_prose(["A###", "B$$$", "C%%%", "D|||", "E&&&", "F***"], 30, 1000 + 10 * i + k) for k in range(2)) for i in range(80)]
    docs = _docs(spark, good + bad + ODD, extra=True)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_figures(docs, labels).collect()}
    assert all(got[i].kept == (i < 80) for i in range(160) if not got[i].base_failed)
    assert sum(not got[i].base_failed for i in range(160)) > 100
    assert (got[160].n_words, got[160].kept, got[169].base_failed) == (0, False, True)
    assert quality.keep_good_documents(docs, labels.limit(0)).columns == docs.columns


def _fingerprint_bit_by_bit(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_equal_those_taken_bit_by_bit(spark):
    texts = [*ODD, "ÀB c", "one two", "A\u00a0b\x1cc d\x0be f", *[_prose(["Oak", "elm", "ÄSH", "\u2003", "fir"], n, n) for n in range(1, 40)]]
    got = {r.doc_id: r.bits % (1 << 64) for r in near_text.fingerprints(_docs(spark, texts)).collect()}
    assert got == {i: _fingerprint_bit_by_bit(t) for i, t in enumerate(texts)}


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for i in range(60):
        own = [pick.choice(words) for _ in range(200)]
        texts += [" ".join(own), " ".join([*own[:-1], "changed"]), " ".join(own).upper()]
    bits = [near_text.simhash(t) for t in texts]
    label = np.arange(len(texts))
    for i in range(len(texts)):
        near = [j for j in range(len(texts)) if bin(bits[i] ^ bits[j]).count("1") <= 3]
        near_text.merge_labels(label, np.full(len(near), i), np.array(near))
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in near_text.near_text_groups(docs).collect()}
    assert all(got[i].component_id == label[i] and got[i].fingerprint == f"{bits[i]:016x}" for i in range(len(texts)))
    kept = near_text.keep_first_of_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.tolist())) and kept.columns == docs.columns


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    one, two, three, four = (_prose([f"{name}{i}" for i in range(50)], 60, 1) for name in ("oak", "elm", "ash", "fir"))
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (0, three), (None, four), (None, four), (None, one), (5, two)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = near_text.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 1), (two, 3), (three, 0), (four, None)])


def test_vantage_point_tree_loses_no_pair(spark):
    pick = np.random.default_rng(2)
    bits = pick.integers(0, 2**63, 3000, dtype=np.int64)
    bits = np.unique(np.concatenate([bits, bits[:300] ^ 0b101, bits[:100] ^ 0b1001001]))
    classes = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits)], "bits long, head long")
    links = near_text.close_classes(classes, sample_rows=500, leaf_rows=200).collect()  # small leaves, so that the tree is deep
    label, expected = np.arange(len(bits)), np.arange(len(bits))
    near_text.merge_labels(label, np.array([r.a for r in links]), np.array([r.b for r in links]))
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3)
    near_text.merge_labels(expected, a, b)
    assert (label == expected).all()


def test_personal_data(spark):
    # Made-up contact data.
    text = ("Mail a.b+c@mail.example.com, or x@y; host 10.0.0.255 not 10.0.0.256. Card 4111 1111 1111 1111, bad 4111 1111 1111 1112. "
            "Phone +1 (555) 010-9999. Email: jane (at) post (dot) org. Born 1999-12-31.")
    docs = _docs(spark, [text, "plain words only", *ODD])
    got = {r.doc_id: r for r in personal_data.personal_data_spans(docs).collect()}
    row = got[0]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    exact = [s for s in row.spans.split(",") if s.split(":")[0] in personal_data.BASE_KINDS]
    assert hashlib.sha256(",".join(exact).encode()).hexdigest() == row.base_sha256
    assert [text[int(a):int(b)] for k, a, b in (s.split(":") for s in row.spans.split(",")) if k == "address"] == ["jane (at) post (dot) org"]
    assert all(got[i].spans == "" for i in range(1, len(ODD) + 2))
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert "[email]" in masked[0].text and "4111 1111 1111 1111" not in masked[0].text and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text == "plain words only" and masked[2].text is None


def _base_spans_one_by_one(text):
    """The exact rules with plain patterns over the whole text."""
    digits = lambda t: [int(c) for c in t if c in "0123456789"]
    luhn = lambda d: sum(sum(divmod(2 * n, 10)) if i % 2 else n for i, n in enumerate(d[::-1])) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(len(p.lstrip("0")) < 4 and int(p[-9:]) < 256 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text) if holds(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_exact_personal_data_equals_brute_force(spark):
    # Made up for the test: random runs of the characters that the rules look at, and numbers of great length.
    pick = random.Random(8)
    texts = ["".join(pick.choice(["1", "4", "0", "12", "255", "@", ".", ".", "-", " ", "+", "(", ")", "a", "é", "b.c", "4111111111111111"])
                     for _ in range(pick.randrange(120))) for _ in range(1500)]
    texts += ["1.2.3." + "0" * 5_000, "1.2.3." + "0" * 5_000 + "7", "9" * 6_000, "1.2.3.4.5.6.7.8", "+" + "1" * 5_000]
    got = {r.doc_id: r for r in personal_data.personal_data_spans(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = _base_spans_one_by_one(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert (got[i].n_email, got[i].n_ip) == tuple(sum(s.startswith(k) for s in want) for k in ("email", "ip"))


def test_many_candidates_in_one_text_take_linear_time():
    model = personal_data.fit_candidate_model()
    text = "phone 555-010-9999 and " * 10_000  # made-up number
    personal_data.find_spans([text[:2300]], model)
    start = time.process_time()
    few = personal_data.find_spans([text[: len(text) // 4]], model)
    quarter = time.process_time() - start
    all_ = personal_data.find_spans([text], model)
    assert len(all_[0]) == 10_000 and len(few[0]) == 2_500
    assert time.process_time() - start - quarter < 8 * quarter


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    pick = random.Random(6)
    parts = ["TARİHİ.", "BELEDİYESİ,", "İ!", "ıI$", "Ünlü%", "don't", "e\u0301.", "ǅ,", "ß", "漢字。", "...", "a.b", "\x1cx", "I\u0307."]
    texts = [*ODD, *parts, *[" ".join(pick.choice(parts) for _ in range(pick.randrange(200))) for _ in range(60)]]
    got = {}
    for r in packing.pack_documents(_docs(spark, texts), path, size=64).collect():
        got.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert sorted(got[i]) == [(k, a, len(ids[a: a + 64]), zlib.crc32(ids[a: a + 64].tobytes())) for k, a in enumerate(range(0, len(ids), 64))]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    texts = [*ODD, *[_prose(["Lorem,", "ipsum!", "Dolor", "it's"], 3 * i, i) for i in range(150)]]
    rows = packing.pack_documents(_docs(spark, texts), path, size=256).collect()
    tokens, filled = {}, {}
    for r in rows:
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert tokens == {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= -(-sum(tokens.values()) // 256) * 1.03 + 1


def test_plan_uses_every_piece_and_is_close_to_the_bound():
    pick = np.random.default_rng(0)
    lengths = np.clip(pick.lognormal(6.5, 1, 5000).astype(int) + 1, 1, 4096)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    used = {}
    plan = packing.plan_sequences(histogram)
    for times, mix in plan:
        assert sum(mix) <= 4096 and times > 0
        for n in mix:
            used[n] = used.get(n, 0) + times
    assert used == histogram
    assert sum(times for times, _ in plan) <= -(-lengths.sum() // 4096) * 1.01 + 1
    assert packing.plan_sequences({}) == []


def test_secrets(spark):
    # Made-up credentials.
    copied, own = "Zz9" + "aB3" * 12, "Qq7" + "xY5" * 12
    texts = [f"see {copied} here", f"again {copied}", f"and {copied}", f"mine é {own}", 'token = "abcdefgh12"', "PassWD: short",
             "AKIA0123456789AB", "f" * 32, "secret: token: abcdefgh", "\x01token=abcdefgh\x02", *ODD]
    got = {r.doc_id: r for r in secret_scan.find_secrets(_docs(spark, texts)).collect()}
    assert [got[i].spans for i in range(3)] == ["", "", ""]  # three owners publish it
    assert got[3].spans == f"opaque:7:{7 + len(own)}"
    assert got[4].spans == "assign:0:19" and got[5].spans == "" and got[6].n_access == 1 and got[7].n_hex == 1
    assert got[8].spans == "" and got[9].spans == "assign:1:15"
    assert all(got[i].spans == "" for i in range(10, 10 + len(ODD)))


def _secrets_one_by_one(text):
    letter = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(letter, ("password", "passwd", "secret", "token"))) + f"|{letter('api')}_?{letter('key')}"
    rules = [("assign", f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    found = [(m.start(), k, m.end()) for k, (_, rule, holds) in enumerate(rules) for m in re.finditer(rule, text or "") if holds(m)]
    return ",".join(f"{rules[k][0]}:{start}:{end}" for start, k, end in sorted(found))


def test_exact_secrets_equal_brute_force(spark):
    # Made-up fragments of credentials, put together at random.
    pieces = ["password", "PassWd", "secret", "toKen", "api_key", "APIKEY", "\u212aey", "to\u212aen", "=", ":", " ", "  ", "'", '"', "\t", "\n", "\x01",
              "é", "\U0001f600", "abcdefgh", "AKIA", "AKIA0123456789AB", "0" * 31, "f" * 33, "x", "-", "a1b2"]
    pick = random.Random(11)
    texts = [*ODD, *["".join(pick.choice(pieces) for _ in range(pick.randint(1, 30))) for _ in range(1500)]]
    got = {r.doc_id: r.base_sha256 for r in secret_scan.find_secrets(_docs(spark, texts)).collect()}
    wrong = [t for i, t in enumerate(texts) if got[i] != hashlib.sha256(_secrets_one_by_one(t).encode()).hexdigest()]
    assert not wrong, wrong[:3]


def test_secret_copied_widely_by_one_owner_is_an_example(spark):
    # Made-up credentials.
    example, own = "Zz9" + "aB3" * 12, "Qq7" + "xY5" * 12
    rows = [(i, f"see {example} here", "docs") for i in range(30)] + [(30 + i, f"mine {own}", "docs") for i in range(5)]
    rows += [(None, "token = abcdefgh12", "docs")] * 30 + [(40, own + " " + own, "docs")]
    got = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.spans, r.n_live) for r in got if r.doc_id is not None and r.doc_id < 30} == {("", 0)}
    assert {(r.spans, r.n_live) for r in got if r.doc_id in range(30, 35)} == {(f"opaque:5:{5 + len(own)}", 1)}
    assert {(r.spans, r.n_live) for r in got if r.doc_id is None} == {("assign:0:18", 0)}
    assert [r.n_live for r in got if r.doc_id == 40] == [2]


def test_licences(spark):
    texts = ["Text.\nReleased under the MIT License.", "released under  the MIT licence", "Licensed under CC BY-NC 4.0.", "under the bridge", *ODD]
    got = {r.doc_id: r for r in licences.find_licences(_docs(spark, texts)).collect()}
    assert (got[0].licence, got[0].likeness, got[0].n_notices) == ("MIT", 1.0, 1)
    assert got[2].licence == "CC-BY-NC-4.0" and len(got) == len(texts)
    assert all(got[i].licence is None and got[i].n_notices == 0 for i in range(3, len(texts)))


def test_licence_notices_within_longer_texts(spark):
    notices = {(name, len(notice.split()) > 12): notice for name, notice in licences.TEMPLATES}
    code = "\n\ndef area(width, height):\n    return width * height\n" * 5
    mit = textwrap.fill(notices["MIT", True], 70)
    gpl = textwrap.indent(textwrap.fill(notices["GPL-3.0", True], 60), "# ")
    texts = [
        f"The MIT Licence\n\nCopyright 2020 A. Baker\n\n{mit}\n\nThe above notice shall be included in all copies.{code}",
        f"# area.py\n#\n{gpl}{code}",
        f"// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.{code}",
        "We wrote this tool for the shop. Released under the MIT License. It measures doors and windows in a minute.",
        "First part: released under the MIT License. Second part, with the pictures of it: licensed under CC BY-SA 4.0. That is all.",
        "Licensed under the Apache License, Version 1.1, as it was then, and released under the old terms of the house.",
    ]
    got = {r.doc_id: (r.licence, r.n_notices) for r in licences.find_licences(_docs(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [("MIT", 1), ("GPL-3.0", 1), ("BSD-3-Clause", 1), ("MIT", 1), ("CC-BY-SA-4.0", 2), (None, 0)]


def _closest_licence(text, likeness=0.8):
    """(licence, likeness) by comparing every stretch of lines and windows with every template."""
    split = lambda t: re.findall(r"[^\W_]+", t.lower())
    pairs = lambda w: set(zip(w, w[1:]))
    words, best = split(text), (0, 0, "")
    for name, notice in licences.TEMPLATES:
        own = pairs(split(notice))
        for part in [words, *map(split, text.split("\n")), *(words[i: i + len(split(notice))] for i in range(len(words)))]:
            found = pairs(part)
            if found and 2 * len(found & own) / (len(found) + len(own)) >= likeness:
                best = min(best, (-2 * len(found & own) / (len(found) + len(own)), -len(own), name))
    return (best[2] or None, -best[0] or None)


def test_licences_equal_brute_force_and_keep_every_row(spark):
    pick = random.Random(9)
    texts = []
    for name, notice in licences.TEMPLATES:
        words = notice.split()
        for changed in (0, 1, len(words) // 12, len(words) // 6):
            own = list(words)
            for _ in range(changed):
                own[pick.randrange(len(own))] = pick.choice(["the", "license", "other", "word"])
            texts.append("Copyright 2020 A. Baker\n\n" * (changed % 2) + textwrap.fill(" ".join(own), pick.choice([40, 70, 2000])) + "\n\nTHE SOFTWARE IS PROVIDED AS IS")
    got = {r.doc_id: r for r in licences.find_licences(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        licence, likeness = _closest_licence(text)
        assert got[i].licence == licence and (got[i].likeness or 0) == pytest.approx(likeness or 0)
    assert [got[4 * i].licence for i in range(len(licences.TEMPLATES))] == [name for name, _ in licences.TEMPLATES]
    rows = [(1, texts[0]), (1, texts[0]), (1, "x"), (None, texts[0]), (None, None), (2, "")]
    assert licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).count() == 6
