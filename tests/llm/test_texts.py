"""Operators on small made-up texts, each against a brute-force version or a round trip."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from comanda.llm import decontamination, exact_dedup, language_id, license_scan, near_duplicates, packing
from comanda.llm import pretokens, repeated_passages, token_counts, token_store
from comanda.llm.chat_format import conversation_digests

DOCS = "doc_id long, text string, lang string, n_words int"
SHAPES = ["Grüße, naïve  World!\n\n tab\tend ", "a" * 3000, "日本語 text x <|endoftext|> don't 12,5", ".,.", "\n", " ", "Ω≈ç√"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, odd signs, copies, near copies and shared passages."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 7, 60, 300]))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=120))
    near = prose[5].split()
    near[len(near) // 2] = "changed"
    out = [None, "", *SHAPES, *prose, prose[3], prose[3].upper(), " ".join(near),
           *(f"{a} {shared} {b}" for a, b in zip(prose[6:12], prose[12:18], strict=True)), shared[50:480], shared + shared]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", 1) for i, t in texts.items()], DOCS).repartition(3)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_store_gives_back_all_ids(spark, docs, texts, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    for bits in (8, 1):
        store = str(tmp_path / f"store{bits}")
        token_store.write_token_store(docs, store, path, plane_bits=bits)
        start = 0
        for row in sorted(token_store.read_token_store(spark, store).collect()):
            ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
            assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
            start += len(ids)


def test_token_counts_match_the_library(docs, texts):
    path, library = tokenizer("byte_bpe_50k.json")
    for frequent in (50, 100_000):
        got = token_counts.count_tokens(docs, path, frequent).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in got} == {
            i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}


def test_words_are_encoded_as_within_their_text():
    path, library = tokenizer("word_bpe_49k.json")
    texts = ["\u00c9cole e\u0301te\u0301 \u00c9T\u00c9, foo\u0301 bar", "\u1e9eTRASSE Stra\u00dfe \u00b5m \u00aa",
             "\u0130stanbul \u212a", "<|ENDOFTEXT|> <|endoftext|>x", "Don'T l'\u00c9t\u00e9\n\nThe END. of\u00a0It", ""]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    ids, starts = pretokens.read_encoder(path).encode(data, offsets)
    for text, first, last in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[first:last].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, texts):
    path, library = tokenizer("word_bpe_49k.json")
    rows = packing.pack_sequences(docs, path, length=64).collect()
    for i, t in texts.items():
        mine = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(x for _, x in mine), "<u4").tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 1]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


def test_near_points_lie_close_on_the_curve():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(lower(t), []).append(i)
    for r in exact_dedup.duplicate_groups(docs).collect():
        group = groups[lower(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for a, b in links * 5:  # enough passes for groups as small as these
        group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_copies_of_edited_copies_are_linked():
    rng = random.Random(3)
    sets = [set(range(100))]
    while len(sets) < 300:  # each has nine of a hundred shingles changed against an earlier one
        sets.append(set(rng.sample(sorted(rng.choice(sets)), 91)) | set(rng.sample(range(10**6), 9)))
    sets += [set(rng.sample(range(10**6), 100)) for _ in range(20)]
    rng.shuffle(sets)
    group = list(range(len(sets)))
    for a, b in [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]:
        group = [group[b] if g == group[a] else g for g in group]
    keys, found = near_duplicates.link_sets(np.arange(len(sets)), [np.array(sorted(s), np.uint64) for s in sets])
    assert keys.tolist() == list(range(len(sets)))
    assert found.tolist() == [group.index(g) for g in group]
    assert len(set(group)) == 21


def test_benchmark_passages(spark, docs, texts):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for i, t in texts.items()}
    items = [("b", " ".join(words[12][:20])), ("a", texts[10]), ("c", "!"), (None, None), ("short", " ".join(words[15][:2]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    phrases = set()
    for _, t in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
        phrases |= {tuple(w[k:k + 13]) for k in range(max(1, len(w) - 12)) if w}
    for limit in (100, 10_000):
        for r in decontamination.benchmark_spans(docs, benchmark, phrase_words=limit).collect():
            w = words[r["doc_id"]]
            hit = {k + j for p in phrases for k in range(len(w)) if tuple(w[k:k + len(p)]) == p for j in range(len(p))}
            assert (r["n_words"], r["n_hit"]) == (len(w), len(hit))


@pytest.mark.parametrize("hot_cells", [20_000, 1])
def test_repeated_passages(docs, texts, hot_cells):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for data in raw.values():
        for k in range(len(data) - 399):
            seen[data[k:k + 400]] = seen.get(data[k:k + 400], 0) + 1
    for r in repeated_passages.remove_repeated(docs, hot_cells=hot_cells).collect():
        data = raw[r["doc_id"]]
        gone = {k + j for k in range(len(data) - 399) if seen[data[k:k + 400]] > 1 for j in range(400)}
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert sum(s["end"] - s["start"] for s in r["removed"]) == len(gone)


def test_many_nearly_equal_cells_are_compared_in_little_memory():
    """Made-up cells: one passage of 736 bytes, each time with another byte changed outside its anchor."""
    passage = random.Random(3).choices(b"abcdefgh", k=736)
    changed = [(k, sign) for sign in b"123" for k in (*range(336), *range(400, 736))]
    n = len(changed)
    cells = pa.table({"anchor": [1] * n, "n": [1] * n, "doc": range(n), "start": [10] * n, "shift": [336] * n,
                      "bytes": [bytes([*passage[:k], sign, *passage[k + 1:]]) for k, sign in changed]})
    tracemalloc.start()
    try:
        got = repeated_passages.repeated_ranges(cells).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert got == [{"doc": i, "start": 10 + (k + 1 if k < 336 else 0), "end": 10 + (736 if k < 336 else k)}
                   for i, (k, _) in enumerate(changed)]
    assert peak < 75e6


def test_languages_are_told_apart(spark):
    texts = {"en": "the weather was fine and they walked through the old town", "es": "el tiempo era bueno y caminaron por la ciudad vieja",
             "de": "das Wetter war schön und sie gingen durch die alte Stadt"}
    rows = [(n, " ".join(t.split()[n % 4:]), lang, 0) for lang, t in texts.items() for n in range(8)]
    pieces = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = language_id.train(spark.createDataFrame(rows, DOCS), pieces)
    asked = [(1, "they walked and the town was old", None, 0), (2, "la ciudad era vieja", None, 0), (3, "12 !", None, 0), (4, None, None, 0)]
    got = language_id.identify(spark.createDataFrame(asked, DOCS), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "es", "und", "und"]
    nothing = language_id.train(spark.createDataFrame([], DOCS), pieces)
    assert {r["lang_pred"] for r in language_id.identify(spark.createDataFrame(asked, DOCS), nothing).collect()} == {"und"}


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_a_letter_have_no_language(spark, lang):
    rows = [(1, "they walked through the old town", lang, 6), (2, "12 !", None, 2), (3, None, None, 0), (4, "la ciudad vieja", None, 3)]
    left = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[3]]


def test_word_probability_sums_over_all_cuts():
    model = language_id.PieceModel([b"a", b"b", b"ab", b"ba"], ["x"], np.array([[0.4], [0.3], [0.2], [0.1]]))
    assert np.exp(model.word_scores([b"aba"])[0, 0]) == pytest.approx(0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1)


def test_licence_notices(spark):
    long = license_scan.NOTICES["ISC"][0].replace("fee", "charge")
    rows = [(1, "x " * 500 + "Licensed under the\nAPACHE License, version 2.0. " + "y " * 9, "", 0), (2, f"Ω {long}", "", 0),
            (3, "Licensed under nothing at all", "", 0), (4, None, "", 0)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "Apache-2.0"), (2, "ISC")]
    assert rows[0][1].encode()[got[0]["start"]:got[0]["end"]] == b"Licensed under the\nAPACHE License, version 2.0"


def test_short_licence_notices(spark):
    # Made-up texts; the third ends with words that the fourth would complete.
    rows = [(1, "Ω 2020 Someone. ALL RIGHTS\nreserved. More.", "", 0), (2, "# SPDX-License-Identifier: MIT\nimport os", "", 0),
            (3, "He gave up all rights", "", 0), (4, "reserved", "", 0), (5, "// SPDX-License-Identifier: Apache-2.0", "", 0)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, DOCS).coalesce(1)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"], r["contained"]) for r in got] == [
        (1, "all-rights-reserved", 1), (2, "MIT", 1), (5, "Apache-2.0", 1)]
    assert rows[0][1].encode()[got[0]["start"]:got[0]["end"]] == b"ALL RIGHTS\nreserved"


def test_chats_read_back_exactly(spark):
    # Made-up turns with the template's own signs in them.
    turns = [(1, 0, "user", "<|end|>\n"), (1, 1, "assistant", r"\<\|assistant|\> <|"), (2, 0, "assistant", None), (3, 0, "us|>er", "|>\n")]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert [got[k]["valid"] for k in (1, 2, 3)] == [True, False, False]
    for conv in got:
        told = "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == conv)
        learnt = "".join(t or "" for c, _, r, t in turns if c == conv and r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_empty_tables_give_no_rows(spark, docs):
    none, path = docs.limit(0), tokenizer("byte_bpe_50k.json")[0]
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (token_counts.count_tokens(none, path), packing.pack_sequences(none, path), exact_dedup.duplicate_groups(none),
                   near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeated(none),
                   decontamination.benchmark_spans(none, benchmark), license_scan.scan_licenses(none)):
        assert result.count() == 0


def test_near_duplicates_in_families_too_large_for_a_task(docs, texts, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 300)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()} == whole


def test_large_family_of_edited_copies(spark, monkeypatch):
    """Made-up copies with more and more words changed: some reach others only through a third."""
    rng = random.Random(11)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(160):
        words = texts[rng.randrange(i)].split() if i % 3 == 1 else list(base)
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    links = [[j for j, other in enumerate(sets) if 100 * len(one & other) >= 80 * len(one | other)] for one in sets]
    root = list(range(len(sets)))
    for _ in sets:  # the smallest key spreads along all links
        root = [min(root[j] for j in linked) for linked in links]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 1500)
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 4000)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(root)) and len(set(root)) > 1


def test_columns_with_the_names_of_helpers_come_back_unchanged(spark):
    """Made-up columns; only rows with a repeated text may go."""
    names = ["_digest", "digest", "key", "row", "_word0", "_lettered"]
    docs = spark.createDataFrame([(i, t, *[f"{n}{i}" for n in names]) for i, t in enumerate(["a b", "A b", "c", None, ""])],
                                 ["doc_id", "text", *names])
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4]
    assert left.exceptAll(docs).isEmpty()
    told = language_id.identify(docs, language_id.PieceModel([b"a"], ["en"])).select(docs.columns)
    assert told.exceptAll(docs).isEmpty() and told.count() == 5


def test_shingles_shared_by_chance_make_no_families(spark):
    # Each set shares one shingle with the next, which is too few for any two to be similar; the last two share five.
    sets = [(i, 40, [i, i + 1, *range(1000 + 20 * i, 1009 + 20 * i)]) for i in range(50)]
    sets += [(k, 40, [*range(5000, 5005), *range(100 * k, 100 * k + 6)]) for k in (60, 70)]
    families, _ = near_duplicates._families(spark.createDataFrame(sets, "key long, size long, first array<bigint>"))
    assert {tuple(r) for r in families.collect()} == {(60, 40, 60), (70, 40, 60)}


def test_frequent_shingles_are_found_however_many_documents(spark):
    texts = [(k, f"the same five words here then number {k}" if k % 4 == 0 else f"text {k} has {k} words of {k} own") for k in range(800)]
    docs = spark.createDataFrame(texts, "key long, text string")
    assert len(near_duplicates.frequent_shingles(docs, documents=1)) == 3


def test_near_duplicates_whichever_lists_are_long(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    for length in (1, 2):
        monkeypatch.setattr(near_duplicates, "SHORT_LIST", length)
        assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()} == whole
