"""Text filters, scores, decontamination, packing and archives on small rows
and on the tables with nulls and repeats."""

import io
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import (bloom_lm, decontamination, language, packing, queries, resampling, toxicity, urls, warc)
from blotter.session import scratch_path
from tests.conftest import sf_dir

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    return sf_dir("odd")


def docs_of(spark, odd):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_language_of_held_out_documents(spark):
    folder = sf_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder).collect()
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(rows) == len(truth) and 100 < len(held) < 350
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    model = language.fit(spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("chat", None)], "text string, lang string"))
    assert model.langs == ["de", "en"]
    assert model.predict("The dog")[0] == "en" and model.predict("hunde")[0] == "de"
    assert model.predict(None) == model.predict(" 12 _!") == model.predict("5² ½") == ("und", 0.0)
    assert model.predict("漢字") == ("de", 0.5)
    empty = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("word") == ("und", 0.0)


def test_toxicity_chain_on_held_out_labels(spark):
    """The rude words are made up for the test."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = [f"w{a}" if a % 9 else "$$$" for a in rng.integers(1, 60, 30)]
        noisy, rude = i % 4 == 0, i % 3 == 0
        words = [w if w != "$$$" or noisy else "calm" for w in words] + (["blorgh" + "xyz"[i % 3]] if rude else [])
        rows.append((i, " ".join(words), int(noisy), int(rude), 1))
    frame = spark.createDataFrame(rows, "id long, text string, noisy int, rude int, always int")
    model = toxicity.fit_chain(frame.where("id < 400"), ["always", "noisy", "rude"])
    held = rows[400:]
    found = [model.probabilities(r[1]) for r in held]
    assert np.mean([(p[2] >= 0.5) == r[3] for p, r in zip(found, held)]) > 0.98
    assert np.mean([(p[1] >= 0.5) == r[2] for p, r in zip(found, held)]) > 0.9
    assert all(p[0] == 1 for p in found) and len(model.probabilities(None)) == 3
    assert len(model.weights[2]) == len(model.features) + 2
    nothing = toxicity.fit_chain(frame.limit(0), ["noisy"])
    assert nothing.probabilities("any text")[0] < 1e-6


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def plain_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_url_rules_and_model(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").union(spark.createDataFrame(
        [(9001, "HTTP://A.Example.NET/en/x?y#z"), (9002, "http://example.net"), (9003, "no scheme/net/"), (9004, ""),
         (9005, "a://b://c.net/"), (9006, "http://notexample.net/en/\nx"), (9007, "http://É.org/fr/")], "page_id long, url string"))
    given = {r.page_id: r.url for r in pages.collect()}
    rows = urls.judge_urls(pages, RULES).collect()
    assert len(rows) == len(given)
    for r in rows:
        host, path, rule, verdict = plain_rule(given[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    ruled = [r for r in rows if r.rule]
    agree = {v: np.mean([r.score > 0 for r in ruled if r.verdict == v]) for v in ("allow", "block")}
    assert agree["allow"] > 0.8 and agree["block"] < 0.2
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_markov_probabilities_sum_to_one():
    grams = Counter("\nabab\n"[i - k:i + 1] for i in range(1, 6) for k in range(3) if i >= k)
    model = urls.MarkovModel(dict(grams))
    p = {c: math.exp(model.log_probability("a", c)) for c in "ab\n?"}
    assert p["a"] + p["b"] + p["\n"] + 65533 * p["?"] == pytest.approx(1)


def plain_leaks(docs, items, width=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item)
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for i in range(len(words)):
            for n in sizes:
                if i + n <= len(words) and (own := windows.get(tuple(words[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= own
        out[doc] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    return out


@pytest.mark.parametrize("block", [decontamination.BLOCK, 100])
def test_leaks_equal_brute_force(spark, odd, block):
    docs = [(i, t) for i, t in docs_of(spark, odd).items()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    items += [(900, "Zwölf kurze"), (901, None), (902, " .,"), (None, "lone item without id"), (903, "zwölf kurze")]
    docs += [(90001, "ZWÖLF kurze zwölf KURZE zwölf"), (90002, "zwölf-kurze zwöLF"), (90003, "a lone item without id"),
             (90004, items[0][1] + " x " + items[0][1]), (90005, ""), (90006, None), (90007, "the " * 3000)]
    got = decontamination.find_contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(
        items, "item_id long, text string"), block=block).collect()
    want = plain_leaks(docs, items)
    assert len(got) == len(docs) and sum(w[1] > 0 for w in want.values()) > 5
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == want[r.doc_id], r.doc_id
        assert sum(s.end - s.start for s in r.spans) == r.n_hit


def test_leaks_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], DOCS)
    assert [tuple(r) for r in decontamination.find_contamination(one, none).collect()] == [(1, 2, 0, [], [])]
    assert decontamination.find_contamination(one.limit(0), none).count() == 0


def test_packing_fills_bins_without_conflicts(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(n), f"s{min(i % 9, 4)}" if i % 7 else None, int(i % 50) if i % 3 else None)
            for i, n in enumerate(rng.integers(0, 300, 700))] + [(800, None, "s1", 1), (801, 1050, "s1", None), (801, 1050, "s1", None)]
    frame = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long").repartition(4)
    got = packing.pack(frame, capacity=500, shard=200).collect()
    about = {r[0]: r for r in rows}
    totals, bins = Counter(), {}
    for r in got:
        totals[r.doc_id] += r.length
        bins.setdefault(r.bin, []).append(r)
    assert totals == {i: (n or 0) * (2 if i == 801 else 1) for i, n, _, _ in rows}
    for held in bins.values():
        held.sort(key=lambda r: (r.offset, r.length))
        assert held[0].offset == 0 and all(a.offset + a.length == b.offset for a, b in zip(held, held[1:]))
        assert held[-1].offset + held[-1].length <= 500
        for place in (2, 3):
            marks = [about[r.doc_id][place] for r in held if about[r.doc_id][place] is not None]
            assert len(marks) == len(set(marks))
    assert packing.pack(frame.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    placed = packing.best_fit([60, 50, 40, 40], [0, 1, 0, -1], [-1, -1, -1, -1], 100)
    assert placed == [(0, 0), (1, 0), (1, 50), (0, 60)]


def test_resampling_prefers_the_target(spark):
    rows = [(i, " ".join((["good", "clean", "prose"] if i % 2 else ["spam", "win", "cash"]) * 5)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], DOCS)
    target = docs.where("doc_id % 2 = 1 and doc_id < 50").select("text")
    got = resampling.resample(docs, target, share=0.25).collect()
    chosen = [r.doc_id for r in got if r.selected]
    assert len(got) == 402 and len(chosen) == 100 and np.mean([i % 2 for i in chosen]) > 0.95
    assert resampling.resample(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("k", [1, 700, 29_999])
def test_kth_largest(spark, k):
    values = np.round(np.random.default_rng(1).standard_normal(30_000) ** 3, 2)
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert resampling.kth_largest(frame, "v", k, bins=16) == np.sort(values)[-k]


def test_archive_round_trip_and_pushdown(spark):
    """The pages are made up; one payload imitates a record boundary."""
    pages = [(1, "http://a/\r\nWARC-Type: x", "<p>é</p>"), (2, "http://b", None), (3, None, ""), (4, "u", "<p>é</p>"),
             (5, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"), (6, "u", "x" * 300_000), (7, "u", "<p>é</p>")]
    warc.register(spark)
    folder = scratch_path(spark, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.archive_records(frame).write.format("warc").mode("append").save(folder)
    back = spark.read.format("warc").load(folder)
    rows = {int(r.record_id): r for r in back.collect()}
    first = {}
    for page, _, html in pages:
        text = (html or "").encode()
        origin = first.setdefault(text, page)
        r = rows[page]
        assert r.payload_digest == warc.digest(text) and r.payload_length == len(text)
        assert (r.record_type, r.refers_to) == (("response", None) if origin == page else ("revisit", str(origin)))
        assert r.payload == (text if origin == page else None)
    assert len(rows) == 7
    assert {r.record_id for r in back.where("record_type = 'revisit'").collect()} == {"3", "4", "7"}
    assert back.where("record_type = 'response' and record_id in ('1', '4')").count() == 1
    headers = spark.read.format("warc").option("payload", "false").load(folder)
    assert headers.where("payload is not null").count() == 0 and headers.count() == 7


def test_archive_of_repeated_and_missing_ids(spark):
    """One record per row, whatever the ids."""
    pages = [(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (2, "c", "y"), (2, "c", "x"), (None, "d", "x"), (None, "e", None)]
    got = warc.archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.record_id or "", r.target_uri, r.record_type, r.refers_to) for r in got) == [
        ("", "d", "response", None), ("", "e", "response", None), ("1", "a", "response", None),
        ("1", "a", "response", None), ("1", "b", "response", None), ("2", "c", "revisit", "1"), ("2", "c", "revisit", "1")]


def test_archives_of_every_write_are_read(spark):
    warc.register(spark)
    folder = scratch_path(spark, "appended")

    def write(page, mode):
        pages = spark.createDataFrame([(page, "u", f"page {page}")], "page_id long, url string, html string")
        warc.archive_records(pages).write.format("warc").mode(mode).save(folder)
        return sorted(r.record_id for r in spark.read.format("warc").load(folder).collect())

    assert [write(1, "append"), write(2, "append"), write(3, "overwrite"), write(4, "append")] == [
        ["1"], ["1", "2"], ["3"], ["3", "4"]]


def test_unwanted_payloads_are_not_decoded():
    row = dict(record_id="1", record_type="response", target_uri="u", payload_digest="d", payload_length=3,
               refers_to=None, payload=b"abc")
    good = warc.record_bytes(row, "2020-01-01T00:00:00Z")
    broken = good.replace(b"\x1f\x8b", b"\x00\x00").replace(b"<1>", b"<2>")  # cannot be decompressed
    found = list(warc.read_records(io.BytesIO(broken + good), lambda r: r["record_id"] == "1"))
    assert [r["payload"] for r in found] == [b"abc"]


def test_language_model_scores(spark, odd):
    docs = docs_of(spark, odd)
    rows = {r.doc_id: r for r in queries.language_model_scores(spark, odd).collect()}
    import zlib
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in docs.items() if i not in held for w in bloom_lm.tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert rows.keys() == docs.keys()
    for i, text in docs.items():
        words, r = bloom_lm.tokens(text), rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(words), n)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), abs=1e-6)
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)


def test_counts_of_the_log_frequency_filter():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 62, 3000).astype(np.uint64)
    counts = np.exp(rng.uniform(np.log(4), np.log(1e6), 3000)).astype(int)
    stored = bloom_lm.LogFrequencyFilter(keys, counts, 4)
    ratio = stored.counts(keys) / counts
    assert ratio.min() > 0.8 and np.quantile(ratio, 0.95) < 1.3
    assert np.mean(stored.counts(rng.integers(0, 1 << 62, 20_000).astype(np.uint64)) > 0) < 0.02


def test_language_model_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    model, counts = bloom_lm.fit(none.select("text"))
    assert bloom_lm.score_texts(none, model, counts).count() == 0
    one = bloom_lm.score_texts(spark.createDataFrame([(1, None)], DOCS), model, counts).first()
    assert one.n_tokens == 1 and one.n_known == 0 and math.isfinite(one.score)


def test_rare_pairs_count_in_a_large_corpus(spark):
    """Two words seen twice among two million tokens, always in one order."""
    filler = spark.range(2000).select(F.expr("repeat(concat('w', id % 50, ' x '), 500)").alias("text"))
    texts = filler.union(spark.createDataFrame([("amber newt",), ("amber newt",)], "text string"))
    docs = spark.createDataFrame([(1, "amber newt"), (2, "newt amber"), (3, None), (4, "w1 x unseen")], DOCS)
    found = []
    for block_bytes in (bloom_lm.BLOCK_BYTES, 100):
        model, counts = bloom_lm.fit(texts, segment_tokens=300_000, block_bytes=block_bytes)
        found.append({r.doc_id: r[1:] for r in bloom_lm.score_texts(docs, model, counts).collect()})
        assert found[-1][1][-1] > found[-1][2][-1] + 1
    assert len(model.blocks) > 1
    for i, values in found[0].items():
        assert values == pytest.approx(found[1][i])


def test_small_language_keeps_its_words(spark):
    model = language.fit(spark.createDataFrame(
        [("the cat and the dog " * 400, "en"), ("kala ja kissa", "fi")], "text string, lang string"), min_share=0.01)
    assert all(map(model.knows, ("kala", "kissa", "the"))) and not model.knows("koira")
    assert model.predict("kissa")[0] == "fi"


def test_near_copies_are_not_packed_together(spark, tmp_path):
    words = [f"w{n}" for n in np.random.default_rng(3).integers(0, 5000, 600)]
    copy = [*words[:300], "other", *words[301:]]
    spark.createDataFrame([(1, "a", " ".join(words)), (2, "b", " ".join(copy))], "doc_id long, source string, text string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    assert len({r.bin for r in queries.packed_documents(spark, str(tmp_path)).collect()}) == 2
