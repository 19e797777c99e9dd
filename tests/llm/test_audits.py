"""Filter audit, manifest and quality classifier, each against a brute-force version or held-out rows."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from comanda.llm import filter_audit, merkle_manifest, quality_classifier

DOCS = "doc_id long, text string, source string, lang string, row int, digest string"


def documents(spark, rows):
    """Documents made up for the test, with columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(3)


def failed_filters(text, earlier):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}
    return "".join(name for name, bad in checks.items() if bad)


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    long = " ".join(words[:250])
    texts = [None, "", "", "  ", long, long, long, long + " $", "A B " * 150, long.upper(), "ok ok", "á b " * 210,
             *(" ".join(rng.choices(words, k=rng.choice([50, 260, 900]))) for _ in range(20))]
    rows = [(i, t, ["a", "", None][i % 3], "en") for i, t in enumerate(texts)]
    good, toxic = {i for i in range(len(rows)) if i % 2}, {4, 5, 6, 7, 99}
    want, earlier, everywhere = {}, set(), {}
    for i, text, part, _ in rows:
        fails, part = failed_filters(text or "", earlier), part or ""
        earlier.add(text or "")
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                counts = want.setdefault((part, "".join(order), step), [0] * 6)
                removed, gone_before = name in fails and not gone, gone
                gone |= name in fails
                for k, hit in enumerate((not gone, removed, gone_before and name in fails, fails == name,
                                         removed and i in good, removed and i in toxic)):
                    counts[k] += hit
                everywhere[part, name] = everywhere.get((part, name), 0) + removed
    want = {key: (*counts, everywhere[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}
    ids = [spark.createDataFrame([(i,) for i in chosen], "id long") for chosen in (good, toxic)]
    got = filter_audit.audit_filters(*filter_audit.failing_rows(documents(spark, rows)), *ids).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_filter_audit_without_rows_or_ids(spark):
    labels = spark.createDataFrame([], "id long")
    none = filter_audit.failing_rows(documents(spark, []).where("false"))
    assert filter_audit.audit_filters(*none, labels, labels).isEmpty()
    nameless = filter_audit.failing_rows(documents(spark, [(None, "same", "a", "en"), (None, "same", "a", "en"), (3, "same", "a", "en")]))
    assert nameless[1].where("filter = 'E'").isEmpty()  # without a smaller id nothing is a copy


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level):
    """The root over ``level`` and for each of its leaves the steps there, built level by level."""
    steps, below = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
        for i, leaves in enumerate(below):
            pair = pairs[i // 2]
            for leaf in leaves:
                steps[leaf].append(("".join(pair[:i % 2]), "".join(pair[i % 2 + 1:])))
        level, below = [digest(*p) for p in pairs], [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return level[0], steps


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 2, "en": 1, "é": 3}, {"": 5, "de": 700, "en": 257, "fr": 256, None: 1}])
def test_manifest_equals_a_tree_built_level_by_level(spark, sizes):
    langs = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    rows = [(n * 1000 + i, f"text {i}" if i % 9 else None, "s", lang) for n, lang in enumerate(langs) for i in range(sizes[lang])]
    leaf = {r[0]: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:2]]) for r in rows}
    trees = [tree([leaf[r[0]] for r in rows if r[3] == lang]) for lang in langs]
    root, tops = tree([t[0] for t in trees])
    want, order = {}, iter(rows)
    for (subroot, proofs), rest in zip(trees, tops, strict=True):
        for steps in proofs:
            key = next(order)[0]
            want[key] = (leaf[key], subroot, root, digest(*[s for step in steps + rest for s in step]), key % 5 != 1)
    docs = documents(spark, rows).selectExpr("*", "if(doc_id % 5 = 1, 'changed', text) AS arrived")
    got = merkle_manifest.verified_rows(docs, ["doc_id", "text"], {"text": "arrived"}).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got} == want
    assert all((r["folded_root"] == root) == r["verified"] for r in got)


def test_manifest_of_repeated_and_missing_keys(spark):
    docs = documents(spark, [(None, "a", "s", "en"), (None, "a", "s", "en"), (1, "a", "s", "en"), (1, "b", "s", "en")])
    assert [r["verified"] for r in merkle_manifest.verified_rows(docs, ["doc_id", "text"]).collect()] == [True] * 4
    assert merkle_manifest.verified_rows(docs.where("false"), ["text"]).isEmpty()


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(0)
    network, sizes = quality_classifier.ByteNetwork(1), [0, 3, 40, 900]
    network.parts = {name: part.astype(float) for name, part in network.parts.items()}
    data, offsets = rng.integers(97, 123, sum(sizes)).astype(np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    wanted, share = np.array([0, 1, 1, 0.0]), np.array([0.1, 0.2, 0.3, 0.4])

    def loss():
        p = network.scores(data, offsets)
        return -(share * np.where(wanted == 1, np.log(p), np.log(1 - p))).sum()

    slopes = network.slopes(data, offsets, wanted, share)
    for name, at in (("filters", (5, 7)), ("bytes", (100, 2)), ("bias", (3,)), ("weights", (40,)), ("weights", (64,)), ("base", (0,))):
        before, moved = network.parts[name][at], []
        for change in (1e-3, -1e-3):
            network.parts[name][at] = before + change
            moved.append(loss())
        network.parts[name][at] = before
        assert slopes[name][at] == pytest.approx((moved[0] - moved[1]) / 2e-3, rel=0.05, abs=1e-4)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.choice([20, 80, 900]))) for _ in range(400)]
    rows = [(i, " ".join(w + "!!" for w in t.upper().split()) if i % 4 == 0 else t, "s", "en") for i, t in enumerate(plain)]
    docs = documents(spark, [*rows, (900, None, "s", "en"), (901, "", "s", "en")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    network = quality_classifier.train(docs.where("doc_id % 5 > 0"), labels)
    got = quality_classifier.with_quality(docs.withColumnRenamed("row", "score"), network).collect()
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got)
    held_out = [r for r in got if r["doc_id"] % 5 == 0 and r["doc_id"] < 400]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in held_out) >= 0.97 * len(held_out)


def test_quality_without_two_labels(spark):
    docs = documents(spark, [(1, "a", "s", "en"), (2, None, "s", "en")])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known, score in ((labels, 1.0), (labels.where("false"), 0.5)):
        network = quality_classifier.train(docs, known)
        assert [r["score"] for r in quality_classifier.with_quality(docs, network).collect()] == pytest.approx([score] * 2)
