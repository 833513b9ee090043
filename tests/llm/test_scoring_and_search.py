"""Classifiers, URL verdicts, licence scan, leaks, search and mixing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wayline.llm import decontamination, licenses, mixing, quality, toxicity, url_filter, vector_search


def test_search_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 8)).round(1)
    x[50:90] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (None, x[0].tolist()), (1150, [1.0, 2.0]), (0, x[0].tolist())]
    got = vector_search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * x).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        want += [(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_trees_learn_and_survive_one_label():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_trees(x[:1000], y[:1000])
    assert ((model.predict(x[1000:]) >= 0.5) == y[1000:]).mean() > 0.95
    assert quality.fit_trees(x[:5], np.ones(5)).predict(x[:3]).min() > 0.5


def test_quality_scores_every_row(spark, odd_documents):
    labels = spark.createDataFrame([(0, 1, 0), (6, 0, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(odd_documents, labels, F.col("doc_id") == 99).collect()
    assert len(got) == odd_documents.count() and all(0 <= r.score <= 1 for r in got)


def test_quality_without_labels_or_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (6, 0), (2, 1)], "doc_id long, quality int")
    no_one = F.col("doc_id") == 99
    got = quality.score_quality(odd_documents, labels.limit(0), no_one).collect()
    assert len(got) == odd_documents.count() and {r.score for r in got} == {0.5}
    assert quality.score_quality(no_documents, labels, no_one).count() == 0


def test_quality_learns_from_no_more_rows_than_asked(spark, make_prose, monkeypatch):
    seen, fit = [], quality.fit_trees
    monkeypatch.setattr(quality, "fit_trees", lambda x, y: seen.append(x.shape) or fit(x, y))
    docs = spark.createDataFrame([(k, make_prose(k, 20)) for k in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] * 2, "doc_id long, quality int")
    quality.score_quality(docs, labels, F.col("doc_id") == -1, max_training_rows=100).collect()
    quality.score_quality(docs, labels, F.col("doc_id") == -1).collect()
    assert 60 < seen[0][0] <= 100 and seen[1][0] == 400


def test_toxicity_tolerates_inserted_characters(make_prose):
    # Insults and sentences are made up for the test.
    insults = ("zorkhead", "flimwit", "grubface")
    texts = [make_prose(k, 30) for k in range(400)]
    label = np.array([k % 4 == 0 for k in range(400)], int)
    texts = [t + " you " + insults[k // 4 % 3] + " go away" if label[k] else t + " you may go away" for k, t in enumerate(texts)]
    machine = toxicity.fit(texts, label)
    hard = ["what a z-o-r-k-h-e-a-d", "f l i m w i t !", "grubxface", "flim*wit"]
    assert (machine.predict(pa.array(hard)) >= 0.3).all()
    clean = [make_prose(k, 30) for k in range(1000, 1100)] + ["", None]
    assert (machine.predict(pa.array(clean)) < 0.3).all()


def test_rules_and_url_parts(spark):
    urls = ["https://A.Example.NET/en/1?x", "http://example.net", "https://x.example.com/de/2#a", "ftp://b.org/fr/3", "no scheme", None, "https://c.org/en/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("x.example.com", "/de/2", "example.com/de/"),
        ("b.org", "/fr/3", "org/fr/"), ("", "", None), ("", "", None), ("c.org", "/en/", None)]
    assert [r.verdict for r in got if r.rule] == ["allow", "block", "allow"] and {r.verdict for r in got} <= {"allow", "block"}


def test_url_models_part_alike_urls(spark):
    # Hosts are made up for the test.
    urls = [(k, f"https://{'casino' if k % 2 else 'library'}{k}.{'bad' if k % 2 else 'good'}/p") for k in range(200)]
    urls += [(k, f"https://{'casino' if k % 2 else 'library'}{k}.test/p") for k in range(200, 240)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), {"bad/": "block", "good/": "allow"}).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


def test_url_models_read_the_query_and_texts_without_scheme(spark):
    # Hosts are made up for the test.
    urls = [(k, f"https://site{k}.{'bad' if k % 2 else 'good'}/go?to={'casino-win' if k % 2 else 'city-library'}") for k in range(200)]
    urls += [(k, f"{'https://' * (k < 220)}page{k}.test/go?to={'casino-win' if k % 2 else 'city-library'}") for k in range(200, 240)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), {"bad/": "block", "good/": "allow"}).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got) and len(got) == 240


def test_licences_are_found_with_changes(spark, make_prose):
    mit = licenses.TEMPLATES["MIT"][1]
    changed = mit.replace("free of charge", "at no cost").replace("Software", "Program", 1)
    texts = [make_prose(1, 300) + " " + changed + " " + make_prose(2, 50) + " " + mit, "Licensed under CC BY-NC 4.0.", make_prose(3, 99), None, ""]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(0, "MIT"), (0, "MIT"), (1, "CC-BY-NC-4.0")]
    assert licenses.align(list("abcde"), list("xbcye")) == [(1, 1), (2, 2), (4, 4)]


def test_related_licences_keep_their_names(spark):
    texts = {name: f"Some words before. {text} And some after" for name, forms in licenses.TEMPLATES.items() for text in forms[:1]}
    texts |= {name + " ": f"Some words before. {forms[-1]} And some after" for name, forms in licenses.TEMPLATES.items()}
    # No template has these versions and names.
    texts |= {"": "This work is licensed under the GNU General Public License, version 1.", " ": "Licensed under CC BY 1.0. Released under the Other License."}
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts.values())], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert got == [(k, name.strip()) for k, name in enumerate(texts) if name.strip()]


def test_leaks_with_other_values_are_found(spark, odd_documents):
    # Questions are made up for the test.
    item = "A train leaves the old station with 40 wagons and Anna counts 12 km until Anna sees the bridge over the river"
    same = item.replace("40", "75").replace("Anna", "Bert").replace("12", "9")
    mixed = item.replace("Anna", "Bert", 1).replace("40", "75")
    texts = [f"before this. {item}. after", f"It was so. {same}. And more text follows", f"So it was. {mixed}", "nothing here", None]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.changed_slots for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {0: 0, 1: 3, 2: 2}
    assert decontamination.remove_leaks(odd_documents, bench).count() == odd_documents.count()


def test_one_changed_value_does_not_hide_a_leak(spark):
    # Questions are made up for the test.
    item = "In the old shop we bought 2 apples and then 2 pears for the long way home to Anna before the rain came and then Anna ate all of them with Anna"
    texts = [item, item.replace("2 apples", "3 apples").replace("2 pears", "4 pears"), item.replace("to Anna", "to Bert")]
    texts.append(item.replace("to Anna", "to Bert").replace("then Anna", "then Carl").replace("with Anna", "with Dora"))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.coverage for r in decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench, coverage=0.5).collect()}
    assert got[0] == got[1] == got[2] == 1 and 0.5 < got[3] < 0.8


def test_names_that_open_sentences_may_change(spark):
    # Questions are made up for the test.
    item = "Tom has 5 apples. Ann has 7 apples. How many apples do they have?"
    texts = [item, "So it was. Eve has 3 apples. Bob has 4 apples. How many apples do they have?",
             "Mary Smith has 3 apples. Bob has 4 apples. How many apples do they have?", "How many apples do they have?"]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert {r.doc_id: r.changed_slots for r in found.collect()} == {0: 0, 1: 3, 2: 3}


def test_short_and_dense_questions_are_found_word_for_word(spark):
    # Questions are made up for the test.
    items = ["What is 12 + 7 * 3?", "Who was Ada?", "Add 12 7 3 9 4 8", "Who is it?"]
    texts = [f"Here it comes. {item} Think well" for item in items[:3]] + ["What is 12 + 7 * 4? Who was Eve? Add 12 7 5 9 4 8", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_mix_meets_targets_and_repeats(spark, make_prose, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 20)
    docs = spark.createDataFrame([(k, make_prose(k, 20 + k % 90), f"s{k % 4}") for k in range(300)], "doc_id long, text string, source string")
    pieces = mixing.mix_sources(docs).filter("words > 0")
    drawn = pieces.groupBy("source").agg(F.sum("words").alias("n"), F.first("target").alias("t")).collect()
    assert all(r.n == int(r.t) for r in drawn)
    assert pieces.groupBy("shard", "position").count().filter("count > 1").isEmpty()
    taken = mixing.taken_words(docs).orderBy("doc_id").collect()
    assert taken == mixing.taken_words(docs.repartition(7)).orderBy("doc_id").collect()
    assert all(r.taken <= 2 * r["size"] for r in taken)
    assert mixing.taken_words(odd_documents).count() == odd_documents.count()
    assert mixing.taken_words(no_documents).count() == 0
    # Without one shard's quota, the mix lacks exactly what that shard would draw.
    quotas = mixing.shard_quotas
    monkeypatch.setattr(mixing, "shard_quotas", lambda *args: quotas(*args).filter("shard != 1"))
    lost = pieces.filter("shard = 1").agg(F.sum("words")).first()[0]
    assert lost > 0 and sum(r.taken for r in mixing.taken_words(docs).collect()) == sum(r.taken for r in taken) - lost


def _plain_targets(sizes, weights=(5, 2, 1)):
    """Targets by sharing out the excess again and again."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [n for n in sizes if n is None]
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names)}
    left, full, target = 1.5 * sum(sizes.values()), set(), {}
    while True:
        rest = sum(w for n, w in weight.items() if n not in full)
        over = {n for n in names if n not in full and left * weight[n] / rest > 2 * sizes[n]}
        if not over:
            return target | {n: left * weight[n] / rest for n in names if n not in full}
        target |= {n: 2.0 * sizes[n] for n in over}
        left, full = left - sum(2 * sizes[n] for n in over), full | over


def test_targets_equal_repeated_sharing(spark):
    rng = np.random.default_rng(4)
    for count in (1, 2, 5, 9, 14):
        sizes = {**{f"s{k}é"[: 2 + k % 2]: int(n) for k, n in enumerate(rng.integers(1, 10 ** rng.integers(2, 6), count))}, None: 50}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: round(r.target, 6) for r in rows} == {n: round(t, 6) for n, t in _plain_targets(sizes).items()}


def test_toxicity_is_trained_in_a_task(spark, make_prose, no_documents, monkeypatch):
    # Insults and sentences are made up for the test.
    rows = [(k, make_prose(k, 30) + (" you zorkhead" if k % 4 == 0 else " you may go"), int(k % 4 == 0)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    want = toxicity.fit([r[1] for r in rows], np.array([r[2] for r in rows]))
    empty = toxicity.train_on_labels(no_documents, docs.select("doc_id", "toxic"))
    assert empty.predict(pa.array(["a word"])).tolist() == [0.5]

    def in_this_process(*_):
        raise AssertionError("the training rows came to the driver")

    monkeypatch.setattr(toxicity, "fit", in_this_process)
    machine = toxicity.train_on_labels(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert np.allclose(machine.table, want.table) and np.isclose(machine.shift, want.shift)
