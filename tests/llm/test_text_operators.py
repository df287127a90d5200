"""Operators on documents and pages against brute force over small rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm import line_templates, mixing, near_duplicates, pii, quality_cnn, quality_rules, vector_duplicates, warc

DOCS = "doc_id long, text string, source string, score string, n long"


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(k, t, (sources or ["s"] * len(texts))[k], "x", 1) for k, t in enumerate(texts)], DOCS)


def _words(n, seed):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n))


@pytest.mark.parametrize("text, kind, found", [  # made-up personal data
    ("write to jo.doe at mail dot example dot org now", "email", "jo.doe at mail dot example dot org"),
    ("jo [at] example (dot) org", "email", "jo [at] example (dot) org"),
    ("to jo at mail.example dot org now", "email", "jo at mail.example dot org"),
    ("to j\u043ehn.doe@example.org now", "email", "j\u043ehn.doe@example.org"),
    ("to jo dot doe@example.org now", "email", "jo dot doe@example.org"),
    ("host one nine two dot one six eight dot one dot seven up", "ip", "one nine two dot one six eight dot one dot seven"),
    ("call plus four nine five five five zero one two three four", "phone", "plus four nine five five five zero one two three four"),
    ("card ４１１１ 1111 1111 1111 ok", "card", "４１１１ 1111 1111 1111"),
])
def test_disguised_spans_map_back_to_the_source(text, kind, found):
    spans = pii.find_disguised(text, pii.find_plain(text))
    assert [text[a:b] for a, b in spans[kind]] == [found]


def test_plain_spans_stay_and_prose_has_none(spark):
    texts = ["a@b.co@c.de 1.2.3.4.5.6.7.8 +49 (0) 555-5010 1", None, "", "look at the dot, one two", "9" * 5000, "look at example.org"]
    rows = pii.find_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].spans == "email:0:6,ip:12:19,ip:20:27,phone:28:46"
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    assert [r.spans for r in rows[1:]] == [""] * 5


def test_rule_counts(spark):
    texts = [None, "", "a b c d e x a b c d e\n\nq #\nq #", "word " * 30, " \x0b the cat of all " + _words(60, 1)]
    for text, r in zip(texts, quality_rules.judge_documents(_docs(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(often), len(lines) - len(set(lines)))
        assert r.kept == (text == texts[-1])


def test_classifier_learns_a_known_signal_and_scores_odd_texts():
    good = np.array([k % 2 for k in range(200)], np.float32)
    texts = [_words(30, k) if y else _words(30, k).replace(" ", "$$ ") for k, y in enumerate(good)]
    net = quality_cnn.train(texts[:150], good[:150], epochs=6)
    assert ((quality_cnn.score(net, texts[150:]) >= 0.5) == good[150:]).mean() >= 0.95
    assert np.isfinite(quality_cnn.score(net, ["", "a", "b b " * 20_000])).all()
    assert np.isfinite(quality_cnn.score(quality_cnn.train([], np.zeros(0, np.float32)), ["x"])).all()


def test_recurring_templates_go_and_copies_stay_whole(spark, folder):
    own = [_words(30, k) for k in range(8)]
    texts = [f"{own[k]}\nPage {k} of the long printed manual for all" for k in range(5)] + [own[5]] * 4 + [None, ""]
    rows = line_templates.drop_recurring_lines(_docs(spark, texts), folder).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own[:5] + texts[5:]
    assert rows[0].source == "s" and rows[0].n_dropped_lines == 1


def test_lines_that_vary_in_two_fields_go(spark, folder):
    posts = [("Ann", "Oslo"), ("Bo", "Rome"), ("Cy", "Bonn"), ("Di", "Lyon"), ("Ed", "Kyiv")]  # made-up names
    own = [_words(90, k) for k in range(5)]
    texts = [f"{x}\nPosted by {name} in the {place} office under the general site terms" for x, (name, place) in zip(own, posts)]
    rows = line_templates.drop_recurring_lines(_docs(spark, texts), folder).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own


def _line_forms(line):
    tokens = line.split()
    ends = [2 + (len(tokens) - 2) * k // 4 for k in range(5)]
    for opened in combinations(range(4), 2 if len(tokens) >= 12 else 1 if len(tokens) >= 6 else 0):
        hidden = {at for k in opened for at in range(ends[k], ends[k + 1])}
        yield len(tokens), opened, tuple(t for at, t in enumerate(tokens) if at not in hidden)


def test_dropped_lines_equal_brute_force(spark, folder):
    random, pages = np.random.default_rng(0), []
    for k in range(12):  # each page varies the same lines of 1 to 30 tokens in up to three places
        lines = [[f"{chr(97 + n % 26)}{chr(97 + at % 26)}" for at in range(n)] for n in (1, 2, 3, 5, 6, 9, 11, 12, 13, 17, 30)]
        for line in lines:
            for at in random.integers(0, len(line), random.integers(0, 4)):
                line[at] = f"x{chr(97 + k)}"
        pages.append([_words(200, k), *map(" ".join, lines)])
    found = Counter(form for page in pages for form in {f for line in page[1:] for f in _line_forms(line)})
    kept = [[page[0], *(x for x in page[1:] if all(found[f] < 3 for f in _line_forms(x)))] for page in pages]
    rows = line_templates.drop_recurring_lines(_docs(spark, ["\n".join(p) for p in pages]), folder).orderBy("doc_id").collect()
    assert [r.text.split("\n") for r in rows] == kept
    assert 12 < sum(map(len, kept)) < sum(map(len, pages))


def test_lines_that_only_edited_copies_share_stay(spark, folder):
    shared, texts = _words(60, 1), []
    for k in range(4):  # each copy has a word of its own in every other line
        lines = [_words(60, 2), shared, _words(60, 3), _words(60, 4)]
        texts.append("\n".join(x if x == shared else f"{x[:150]} and{k} {x[150:]} and{k} {x[:9]}" for x in lines))
    texts = [t.replace(" w1", " e1").replace(" w2", " the w2") for t in texts]
    rows = line_templates.drop_recurring_lines(_docs(spark, texts), folder).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


def test_copies_and_short_pages_lose_boilerplate_too(spark, folder):
    terms, copied = _words(40, 50), f"{_words(30, 51)}\n{_words(30, 52)}"
    own = [_words(n, k) for k, n in enumerate((90, 90, 90, 5))] + [copied] * 4
    rows = line_templates.drop_recurring_lines(_docs(spark, [f"{x}\n{terms}" for x in own]), folder).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own


def test_near_duplicates_equal_brute_force(spark, folder):
    base = _words(120, 0).split()
    texts = [None, "", "a b", "a b", _words(120, 9), "b a"]
    for k in range(40):
        some = list(base)
        for at in np.random.default_rng(k).integers(0, 120, k % 7):
            some[at] = f"x{k}"
        texts.append(" ".join(some))
    classes = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a and b and near_duplicates.overlap(a, b) >= 0.8 and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    rows = near_duplicates.find_near_duplicates(_docs(spark, texts), folder).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == classes
    assert [r.kept for r in rows] == [c == k for k, c in enumerate(classes)]


def test_signatures_estimate_weighted_overlap():
    a, b = "p q r s t " * 30 + _words(60, 1), "p q r s t " * 20 + _words(60, 1)
    x, y = near_duplicates.bag_signatures([a, b], slots=4000)
    assert abs((x == y).mean() - near_duplicates.overlap(a, b)) < 0.04
    assert np.allclose(near_duplicates.overlap_table([a], [b]), near_duplicates.overlap(a, b))


def test_mix_meets_targets_and_reruns_agree(spark, folder):
    texts = [_words(1 + k % 50, k) for k in range(600)] + [None, ""]
    sources = [("a", "b", None)[min(k % 5, 2)] for k in range(602)]
    rows = [mixing.mix_sources(_docs(spark, texts, sources).repartition(n), f"{folder}/{n}").orderBy("doc_id").collect() for n in (2, 7)]
    assert rows[0] == rows[1] and len(rows[0]) == 602
    for target in {r.target for r in rows[0]}:
        assert abs(sum(r.taken for r in rows[0] if r.target == target) - target) <= 50
    assert all(r.taken <= 3 * r["size"] for r in rows[0])


def test_archives_round_trip(spark, folder):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/ b\n", big, "x"), (2, None, "small", "x"), (3, "u", big, "x"), (4, "u", "small", "x"), (5, "u", None, "x"), (9, "u", big, "x")]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), folder)
    rows = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    for key, _, html, _ in pages:
        data = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert rows[key].refers_to == (9 if html == big and key != 9 else None)


def test_versions_of_a_page_keep_their_own_payloads(spark, folder):
    pages = [(1, "u", "a" * 2000), (1, "u", "b" * 3000), (2, "u", "a" * 2000)]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = warc.read_archives(manifest, folder).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in rows) == [
        (1, 2000, "revisit"), (1, 3000, "response"), (2, 2000, "response")]


def test_reader_refuses_damaged_archives():
    record = warc.record_bytes(1, "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None, "2024-01-01T00:00:00Z")
    data = gzip.compress(record) + gzip.compress(record)
    assert len(list(warc.read_records(io.BytesIO(data), block_bytes=7))) == 2
    for bad in (data[:-9], gzip.compress(record.replace(b"abc", b"abd")), gzip.compress(record[:-1])):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_near_vectors_equal_brute_force(spark, folder):
    random = np.random.default_rng(0)
    base = random.standard_normal((30, 8))
    vectors = np.concatenate([base, base[:5] * 3, base[np.zeros(40, int)] + 0.07 * random.standard_normal((40, 8))]).tolist()
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [1.0]]
    labels = [k % 2 for k in range(len(vectors))] + [0] * len(odd)
    table = spark.createDataFrame(
        [(k, v, y, "x") for k, (v, y) in enumerate(zip(vectors + odd, labels))], "vec_id long, embedding array<double>, label int, unit string")
    rows = vector_duplicates.find_near_vectors(table, folder).orderBy("vec_id").collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = (unit @ unit.T >= 0.98) & (np.array(labels[:len(unit)])[:, None] == np.array(labels[:len(unit)])[None, :])
    np.fill_diagonal(hits, False)
    assert [r.n_links for r in rows] == hits.sum(1).tolist() + [0] * len(odd)
    groups = np.arange(len(unit))
    for _ in range(len(unit)):
        groups = np.minimum(groups, np.where(hits, groups[None, :], len(unit)).min(1))
    assert [r.component_id for r in rows][:len(unit)] == groups.tolist()


def test_columns_may_have_any_name(spark, folder):
    names = ["row", "_row", "_drop", "lines", "all", "doc", "copies", "_copies"]
    texts = [f"{_words(30, k)}\nall of these pages end like this" for k in range(4)]
    docs = spark.createDataFrame([(k, t, *names) for k, t in enumerate(texts)], ["doc_id", "text", *names])
    dropped = line_templates.drop_recurring_lines(docs, folder)
    assert {tuple(r[n] for n in names) for r in dropped.collect()} == {tuple(names)} and dropped.agg({"n_dropped_lines": "sum"}).first()[0] == 4
    mixed = spark.createDataFrame([(0, 2), (1, 0), (2, 1)], "doc_id long, copies long")
    repeated = mixing.repeat_documents(docs, mixed)
    assert repeated.columns == docs.columns and sorted(r.doc_id for r in repeated.collect()) == [0, 0, 2]
