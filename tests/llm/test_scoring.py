"""Toxicity, likelihood, quality rules, URL templates and licences on small invented rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from mixspark.llm import divergence, jobs, licences, maxent, toxicity, url_templates

DOCS = "doc_id long, text string, lang string"


def test_passages_are_the_maximal_segments():
    """Against the definition: take the best segment, then the same on both sides of it."""

    def best(scores, start, end):
        sums = [(sum(scores[i:j]), -(j - i), -i, i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
        top = max(sums, default=(0,))
        if top[0] <= 0:
            return []
        i, j = top[3:]
        return best(scores, start, i) + [(i, j, top[0])] + best(scores, j, end)

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -1.5, -0.5, 1.25, 2.75, 4.125]) + rng.random() * 1e-3 for _ in range(rng.randrange(12))]
        found = toxicity.passages_of(np.array(scores))
        assert [p[:2] for p in found] == [p[:2] for p in best(scores, 0, len(scores))]


def test_passages_of_a_very_long_text_take_linear_time():
    """Toxic words far apart: no passage ever joins another, and every one has to be remembered."""
    for step in (-1.5, -0.5):
        scores = np.tile([1.0, step], 300_000)
        started = time.process_time()
        found = toxicity.passages_of(scores)
        assert time.process_time() - started < 10
        assert len(found) == (300_000 if step < -1 else 1)


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(2)
    rude = ["grumblefoo", "snarkbaz"]  # invented words that only the documents labelled toxic use
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdef", k=5)) for _ in range(rng.choice([8, 60]))]
        if i % 5 == 0:
            words[3:5] = rude
        rows.append((i, " ".join(words), "en"))
    docs = spark.createDataFrame(rows + [(600, None, None), (601, "", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    wrong = [i for i in range(400, 600) if (scored[i]["score"] >= 0.5) != (i % 5 == 0)]
    assert not wrong
    assert scored[600]["score"] == scored[601]["score"] < 0.5
    assert [(p["start"], p["end"]) for p in scored[405]["passages"]] == [(3, 5)]


def test_model_without_labels_scores_all_alike(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, "en")], DOCS)
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r["toxicity"]["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())


def test_likelihood_counts_and_held_out_gain(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(maxent, "SENT", 5_000)  # so that many words are counted by the join
    rows = jobs.text_likelihood(spark, mid_dir).collect()
    docs = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b" "] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r["held_out"] for w in docs[r["doc_id"]])
    total = sum(counts.values())
    for r in rows:
        words = docs[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"], r["n_known"]) == (len(words), total, sum(w in counts for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel=1e-9)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_likelihood_equals_a_plain_version_of_the_model(spark, monkeypatch):
    """Word by word and step by step; probabilities of all words sum to one; equal texts score alike among any neighbours."""
    monkeypatch.setattr(maxent, "SENT", 30)
    monkeypatch.setattr(maxent, "PER_PLACE", 2)
    monkeypatch.setattr(maxent, "BATCH", 7)  # cuts texts in the middle
    rng = random.Random(6)
    same = "w1 w2 W3 w250 unseen w2 w1"
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, same if i % 20 == 0 else t) for i, t in enumerate(texts)] + [(300, None), (301, "")], "doc_id long, text string")
    training = docs.where("doc_id % 20 <> 0")
    counts = maxent.word_counts(training)
    model = maxent.learn(training, counts)
    assert np.abs(model.weights).max() > 0.01
    numbers, known = maxent.WordNumbers(model.hashes), {r["word"]: r["n"] for r in counts.collect()}
    end, tree, whole = numbers[maxent.END], model.tree, (1 << 64) - 1

    def log10_of(word: int, one: int, two: int) -> float:
        """`word` is the number of a word, or the place shared by rare words."""
        a, b = one * 0x9E3779B97F4A7C15 & whole, two * 0xC2B2AE3D27D4EB4F & whole
        near, found = (a, b, (a ^ b >> 7) * 0x165667B19E3779F9 & whole), 0.0
        for step in tree.steps[tree.first[word] : tree.first[word] + tree.depth[word]].tolist():
            group, member = divmod(step, maxent.BRANCHES)
            scores = tree.bias[:, group].astype(float)
            for table, h in zip(model.weights, near):
                scores += table[:, ((h ^ group * 0x9FB21C651E98DF25 & whole) * 0xD6E8FEB86659FD93 & whole) * table.shape[1] >> 64]
            found += scores[member] - np.log(np.exp(scores).sum())
        return found / math.log(10)

    def plain(text: str | None) -> float:
        v = [numbers[w] for w in maxent.tokens_of(text)]
        found, one, two = 0.0, end, end
        for word, written in zip(v, maxent.tokens_of(text)):
            place = word if word < maxent.RARE else len(model.hashes) + word % len(model.shared)
            found += log10_of(place, one, two)
            if word >= maxent.RARE:
                found += math.log10((known.get(maxent.word_hash(written), 0) + 1) / model.shared[place - len(model.hashes)])
            one, two = word, one
        return found

    places = len(model.hashes) + len(model.shared)
    assert len(model.shared) > 10 and sum(10 ** log10_of(p, numbers[b"w1"], end) for p in range(places)) == pytest.approx(1, abs=1e-5)
    words = {numbers[w]: w for w in (f"w{i}".encode() for i in range(300)) if numbers[w] >= maxent.RARE}
    mass = Counter()
    for number, word in words.items():
        mass[number % len(model.shared)] += known[maxent.word_hash(word)] + 1 if maxent.word_hash(word) in known else 0
    assert [mass[i] + 1 for i in range(len(model.shared))] == model.shared.tolist()

    monkeypatch.setattr(maxent, "learn", lambda *_: model)
    scored = {r["doc_id"]: r["score"] for r in maxent.score_texts(docs, training).collect()}
    for row in docs.where("doc_id < 60 or doc_id >= 300").collect():
        assert scored[row["doc_id"]] == pytest.approx(plain(row["text"]), abs=1e-4)
    assert len({scored[i] for i in range(0, 300, 20)}) == 1


def test_likelihood_without_training(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (None, None, None)], DOCS)
    rows = maxent.score_texts(docs, docs.limit(0)).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows) == [(1, 0, 0), (3, 0, 0)]


def test_quality_counts(spark):
    texts = [None, "", "  \n ", "a b c a b c d", "x y z\n\nx y z\nq #*& 5\n x y z", "a a a a", "one two", "é b c d é b c\u00a0e é b c d"] + ["the cat sat on a mat " * 20]
    found = {r["doc_id"]: r for r in divergence.judge_quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        again = {k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(j, j + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i]["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (found[i]["kept"] and found[i]["base_failed"])


def test_languages_without_short_common_words_are_judged_by_characters(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(6, 12))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(30)]
    rows = [(i, text + (" of" if i == 0 else ""), "long") for i, text in enumerate(texts)]  # one short word in the whole language
    rows.append((30, " ".join("#" * 9 for _ in range(20)) + " " + " ".join(f"{i:09}" for i in range(100)), "long"))
    kept = {r["doc_id"]: r["kept"] for r in divergence.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in range(31) if not kept[i]] == [30]


def test_distance_of_histograms(spark):
    from pyspark.sql import functions as F

    rows = [([1.0, 0.0], [0.0, 3.0]), ([2.0, 2.0], [5.0, 5.0]), ([0.0, 0.0], [1.0, 1.0]), ([3.0, 1.0], [1.0, 1.0])]
    found = spark.createDataFrame(rows, "p array<double>, q array<double>").select(divergence.js_distance(F.col("p"), F.col("q"))).collect()
    m, p, q = np.array([0.625, 0.375]), np.array([0.75, 0.25]), np.array([0.5, 0.5])
    last = math.sqrt((p * np.log2(p / m)).sum() / 2 + (q * np.log2(q / m)).sum() / 2)
    assert [r[0] for r in found] == [pytest.approx(1), pytest.approx(0), None, pytest.approx(last)]


def test_url_rules_and_templates(spark):
    urls = {
        "https://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/es/#a": ("b.net", "/es/", "net/es/", "block"),
        "x://b.com": ("b.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    mixed = [f"http://c.net/{'fr' if i % 10 else 'de'}/{i}" for i in range(60)]  # nine of ten are blocked by rule
    rows = [(i, u) for i, u in enumerate([*urls, *mixed])]
    found = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert len(found) == len(rows)
    for i, expected in enumerate(urls.values()):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected
    assert {r["template"] for r in found.values() if r["host"] == "c.net"} == {"/fr/*/", "/de/*/"}
    assert {r["verdict"] for r in found.values() if r["host"] == "c.net" and r["rule"] is None} == {"allow"}


def test_url_templates_are_judged_by_their_own_labels(spark):
    urls = [f"http://d.net/{s}/{i}" for s in ("es", "fr") for i in range(4)] + ["http://d.net/it/1"]  # too few of each for templates of their own
    urls += [f"http://e.net/{s}/{i}" for s in ("es", "en") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, jobs.URL_RULES).collect()
    verdicts = {(r["host"], r["path"].split("/")[1]): r["verdict"] for r in rows}
    assert verdicts["d.net", "it"] == "block"
    assert (verdicts["e.net", "es"], verdicts["e.net", "en"]) == ("block", "allow")
    labelled = [("f.org", "/a/", 1)] * 9 + [("f.org", "/a/*/", None)] * 9 + [("f.org", "/b/*/", None)] * 9
    shares = url_templates.template_purity(spark.createDataFrame(labelled, "host string, template string, label int")).collect()
    assert {r["template"]: r["blocked_share"] >= url_templates.BLOCK_FROM for r in shares} == {"/a/": True, "/a/*/": True, "/b/*/": False}


def test_similar_url_branches_merge(spark):
    # host, template, blocked and allowed URLs, those without a label
    templates = {"/a/*/": (30, 10, 0), "/b/*/": (3, 2, 0), "/c/*/": (0, 40, 0), "/d/*/": (0, 0, 9), "/b/x/": (0, 9, 0), "/e/*/": (1, 0, 20)}
    urls = [("g.org", t, label) for t, counts in templates.items() for label, n in zip((1, 0, None), counts) for _ in range(n)]
    found = url_templates.template_purity(spark.createDataFrame(urls, "host string, template string, label int")).collect()
    assert len(found) == len(templates)
    # /b/ as a whole has 3 of 14 blocked: unlike /a/ and, by two standard errors, unlike /c/.
    assert {r["template"]: r["branch"] for r in found} == {
        "/a/*/": "/a#e/*/", "/e/*/": "/a#e/*/", "/b/*/": "/b/*/", "/b/x/": "/b/x/", "/c/*/": "/c/*/", "/d/*/": "/d/*/",
    }
    share = {r["template"]: r["blocked_share"] for r in found}
    assert share["/a/*/"] == pytest.approx((31 + 0.3 * 4) / (41 + 4))
    assert share["/e/*/"] == pytest.approx((31 + 0.3 * (20 * 41 + 4)) / (41 + 20 * 41 + 4))  # a blocked sibling does not block URLs without a label
    assert share["/d/*/"] == url_templates.NEUTRAL

    few = [("h.org", "/a/", 1)] * 30 + [("h.org", "/a/", 0)] * 10 + [("h.org", "/b/", 1)] * 3 + [("h.org", "/b/", 0)] * 2
    shares = url_templates.template_purity(spark.createDataFrame(few, "host string, template string, label int")).collect()
    assert {(r["template"], r["branch"], r["blocked_share"] >= url_templates.BLOCK_FROM) for r in shares} == {("/a/", "/a#b/", True), ("/b/", "/a#b/", True)}


def test_licences_by_wording(spark):
    mit = re.sub(r"\s+", " ", licences.KNOWN["MIT"])
    texts = [
        "Copyright (c) 2020 Someone\n" + mit.upper().replace("SUBLICENSE", "SUB-LICENCE"), "Some text\nreleased under the MIT  Licence\nmore",
        mit + " and more", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
    ]
    rows = licences.scan_licences(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(r["licence"], r["line_licences"]) for r in rows] == [
        ("MIT", ["MIT"]), (None, ["MIT"]), (None, []), (None, []), (None, []), (None, ["Apache-2.0", "CC-BY-NC-4.0"]),
    ]


def test_complete_licence_files(spark):
    """Files as projects ship them, with title and copyright line; the holders are made up for the test."""
    known, holder = licences.KNOWN, "Copyright (c) 2021 Someone Else\n"
    bsd = known["BSD-3-Clause"].replace("the copyright holder nor", "Example University nor").replace("THE COPYRIGHT HOLDERS AND", "THE TRUSTEES AND")
    apache = known["Apache-2.0"]
    files = {
        "MIT License\n\n" + holder + "\n" + known["MIT"]: "MIT",
        "The MIT License (MIT)\n\n" + holder + "\n" + known["MIT"]: "MIT",
        "# ISC License\n\n" + holder + "\n" + known["ISC"]: "ISC",
        bsd: "BSD-3-Clause",
        'BSD 2-Clause "Simplified" License\n\n' + known["BSD-2-Clause"]: "BSD-2-Clause",
        apache: "Apache-2.0",
        apache[: apache.index("APPENDIX")]: "Apache-2.0",
        apache.replace("[yyyy] [name of copyright owner]", "2021 Someone Else"): "Apache-2.0",
        **{known[name]: name for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0")},
        known["GPL-3.0"] + "\nand a text of its own": None,
        "MIT License": None,
    }
    rows = licences.scan_licences(spark.createDataFrame([(i, t, "en") for i, t in enumerate(files)], DOCS)).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == list(files.values())
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.'
    assert licences.scan_licences(spark.createDataFrame([(1, header, "en")], DOCS)).first()["line_licences"] == ["Apache-2.0"]


@pytest.mark.parametrize("job", ["source_mix", "document_toxicity", "near_duplicates", "exact_duplicates", "quality_verdicts", "document_licences"])
def test_every_document_of_a_table_with_odd_rows_has_a_result(spark, odd_dir, job):
    assert getattr(jobs, job)(spark, odd_dir).count() == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
