"""The corpus operators on small made-up rows, against brute force and round trips.

All texts, conversations and insults here are invented for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklake.llm import bin_packing, decontamination, language, license_scan, near_duplicates, quality_rules, sequence_packing, tables, toxicity
from tracklake.llm.chat_format import CONTROL, TEMPLATE, format_conversations, read_back
from tracklake.llm.components import stored
from tracklake.llm.chat_template import Template, TemplateError
from tracklake.llm.deobfuscation import Decoder, plain_tokens, trigram_counts
from tracklake.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance
from tracklake.llm.url_reputation import filter_urls, names_unwanted

DOCS = "doc_id long, text string, score double, node string"  # the last two clash with names used inside
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "den", "lis", "mar")]


def some_texts(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(20, 60))) for _ in range(n)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "  \n ", "one", "one two three four", "é" * 50_000, "one two three four", "word " * 20_000]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_template_renders_and_marks_trained_text():
    source = "{% set end = '!' + '?' %}{% for m in messages %}{% if loop.first %}<{% elif m.role != 'b' %}-{% else %}={% endif %}"
    source += "{% generation %}{{ m['text'] | trim }}{% endgeneration %}{% if loop.last %}{{ end }}{% endif %}{% endfor %}"
    messages = [{"role": "a", "text": " x "}, {"role": "b", "text": "y"}, {"role": "c", "text": None}]
    pieces = list(Template(source, ()).render(messages=iter(messages)))
    assert "".join(t for t, _ in pieces) == "<x=y-!?"
    assert [t for t, trained in pieces if trained] == ["x", "y"]
    for bad in ("{% if x %}", "{{ x | unknown }}", "{{ x y }}", "{% import os %}", "{{ 'a }}"):
        with pytest.raises(TemplateError):
            Template(bad, ())
    assert list(Template("{{ x.__class__ }}", ()).render(x="text")) == []


def test_escaping_is_reversible_and_leaves_no_control_string():
    template, rng = Template(TEMPLATE, CONTROL), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices([*CONTROL, "\\", "<", "s>", "[", "ok", "/"], k=6))
        safe = template.escape(text)
        assert template.unescape(safe) == text and not any(c in safe for c in CONTROL)


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(
        [(1, 2, "assistant", "<|over|>b"), (1, 1, "user", "a"), (2, 1, None, None), (2, None, "assistant", "last")],
        "conv_id long, turn int, role string, text string",
    )
    found = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    from hashlib import sha256

    assert found[1].turns_sha256 == sha256(b"user\na\nassistant\n<|over|>b\n").hexdigest()
    assert found[1].loss_sha256 == sha256(b"<|over|>b").hexdigest() and found[1].loss_chars == 9
    assert found[2].turns_sha256 == sha256(b"\n\nassistant\nlast\n").hexdigest()
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_benchmark_passages_are_found_and_removed(spark):
    items = some_texts(5, 3) + ["short item here", None, ""]
    passage = " ".join(items[0].split()[3:16])
    texts = [*some_texts(20, 4), "Start " + passage.upper() + ", end " * 20, "x short item, HERE y z w v", *ODD]
    docs = docs_of(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        own = words(item)
        n = min(10, len(own))
        for at in range(len(own) - n + 1) if n else ():
            windows.setdefault(tuple(own[at : at + n]), set()).add(str(i))
    for row in decontamination.find_overlaps(docs, benchmark).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(own[at : at + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
    clean = decontamination.remove_overlaps(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert decontamination.find_overlaps(clean, benchmark).filter("n_hit > 0").count() == 0
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_bins_hold_every_piece_once():
    rng = np.random.default_rng(0)
    counts = np.bincount(rng.integers(1, 101, 5000), minlength=101)
    bins = bin_packing.pack_counts(counts, 100)
    runs = bin_packing.place_runs(bins, 100)
    lengths = np.repeat(np.arange(101), counts)
    ranks = np.concatenate([np.arange(n) for n in counts])
    at, offsets = bin_packing.places(runs, lengths, ranks)
    order = np.lexsort((offsets, at))
    at, offsets, lengths = at[order], offsets[order], lengths[order]
    first = np.append(True, at[1:] != at[:-1])
    assert (offsets[first] == 0).all() and (offsets[1:] == np.where(first[1:], 0, offsets[:-1] + lengths[:-1])).all()
    assert (offsets + lengths).max() <= 100
    assert at.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    definition = sequence_packing.default_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    texts = [*some_texts(10), *ODD, "It's J̌ 3x <|endoftext|> a_b   NAÏVE!!", "don't stop's"]
    rows = sequence_packing.pack(docs_of(spark, texts), definition, 64).collect()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    want = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 64):
            want[i, at // 64] = (at, len(ids[at : at + 64]), crc32(ids[at : at + 64].tobytes()))
    assert found == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_url_rules_and_reputation(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "bad.net/x/"))
    urls = ["http://a.COM/1?q", "http://b.example.com/en/2", "http://www.example.com/en/#x", "http://notexample.com/en/1", "nothing", None, "http://com"]
    urls += [f"http://bad.net/x/{n}" for n in range(60)] + ["http://bad.net/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [found[n].rule for n in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", "com/", None, None, None]
    assert [found[n].verdict for n in range(4)] == ["allow", "block", "allow", "allow"]
    assert (found[0].host, found[0].path, found[5].host) == ("a.com", "/1", "")
    assert found[len(urls) - 1].rule is None and found[len(urls) - 1].verdict == "block"
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_hosts_with_few_blocked_pages_stay_allowed(spark):
    urls = [f"http://{host}.net/{'es' if n < blocked else 'en'}/{n}" for host, blocked in (("clean", 3), ("bad", 57)) for n in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = filter_urls(pages, (("block", "net/es/"),)).filter("rule is null").select("host", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("clean.net", "allow"), ("bad.net", "block")}


def test_hosts_are_judged_by_what_their_pages_are_about(spark):
    # Made-up pages: one host is all about betting, one mentions it once, one has no HTML.
    about = lambda host, n: "<p>Casino &amp; more</p>" if host == "play" or (host, n) == ("news", 3) else "<p>casinos</p>"
    rows = [(f"http://{host}.org/{n}", None if host == "bare" else about(host, n)) for host in ("play", "news", "bare") for n in range(60)]
    rows += [(None, "casino"), ("no address", "casino"), ("http://play.org/kept/1", "casino")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = filter_urls(pages, (("allow", "org/kept/"),), bad_page=names_unwanted(F.col("html")))
    verdicts = {tuple(r) for r in found.select("host", "rule", "verdict").distinct().collect()}
    blocked = {("play.org", None, "block")}
    assert verdicts == blocked | {("play.org", "org/kept/", "allow"), ("news.org", None, "allow"), ("bare.org", None, "allow"), ("", None, "allow")}
    assert found.count() == len(rows)


def test_fingerprints_estimate_and_merge(spark):
    a, b = some_texts(2, 8)
    long = " ".join(some_texts(40, 9))
    df = docs_of(spark, [a, a, b, long, long + " " + a, *ODD]).withColumn("fingerprint", fingerprint(F.col("text")))
    prints = {r.doc_id: r.fingerprint for r in df.collect()}
    assert prints[0] == prints[1] and prints[5] == prints[6] == prints[7] == [] and len(prints[8]) == 1
    pair = df.filter("doc_id = 3").select(F.col("fingerprint").alias("x")).crossJoin(df.filter("doc_id = 4").select(F.col("fingerprint").alias("y")))
    near, inside, many = pair.select(resemblance(F.col("x"), F.col("y")), containment(F.col("x"), F.col("y")), distinct_shingles(F.col("x"))).first()
    true = len({tuple(long.split()[i : i + 5]) for i in range(len(long.split()) - 4)})
    assert near > 0.85 and inside > 0.85 and abs(many - true) < 0.5 * true
    whole = merge(df.filter("doc_id < 4").withColumn("all", F.lit(1)), "all").first().fingerprint
    assert whole == sorted(set(prints[0]) | set(prints[2]) | set(prints[3]))[:64]


def test_license_phrases_and_notices(spark):
    texts = ["x Licensed under the Apache License, Version 2.0. y", "All Rights Reserved; cc-by", "released under a license", *ODD]
    rows = license_scan.scan_licenses(docs_of(spark, texts)).collect()
    found = {r.doc_id: ([tuple(p) for p in r.phrases], [n.label for n in r.notices]) for r in rows}
    assert found[0] == ([], ["apache-2.0"])
    assert found[1][0] == [(0, "reserved"), (3, "cc-by")]
    assert all(found[n] == ([], []) for n in range(2, len(texts)))


def test_licences_are_told_apart():
    finder = license_scan.NoticeFinder(license_scan.PHRASES, license_scan.NOTICES)
    rng = random.Random(4)
    for label, notices in license_scan.NOTICES.items():
        for notice in notices:
            spaced = notice.replace(" ", "\n * ")  # as in the comment at the head of a file
            text = " ".join([*rng.choices(WORDS, k=30), spaced, *rng.choices(WORDS, k=30)])
            assert {name for _, _, name, _ in finder.scan(text.encode())[2]} == {label}, notice
            long = notice.split()
            if len(long) >= 20:  # shortened at the end
                short = " ".join(long[: -(len(long) // 6)])
                assert label in {name for _, _, name, _ in finder.scan(short.encode())[2]}, short


def test_license_phrases_equal_brute_force():
    finder = license_scan.NoticeFinder(license_scan.PHRASES, license_scan.NOTICES)
    rng = random.Random(5)
    parts = [w for phrase in license_scan.PHRASES for w in phrase.split()]
    for _ in range(300):
        text = rng.choice(["-", " ", ". "]).join(rng.choices(parts, k=rng.randint(0, 60)))
        own = words(text)
        want = [
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()
        ]
        count, phrases, _ = finder.scan(text.encode())
        assert count == len(own) and sorted(phrases) == sorted(want)


def test_disguised_words_are_restored():
    words = pa.array(["idiot", "stupid", "loser", "thing", "water", "letter"])
    decoder = Decoder(trigram_counts(words, np.full(6, 1000)))
    assert [decoder.word(w) for w in ("1d10t", "stuuupid", "l.o.s.e.r", "l0$er")] == ["idiot", "stupid", "loser", "loser"]
    _, codes, found = decoder.batch(pa.array(["you i d i o t now", None, ""]))
    assert "idiot" in found.take(pa.array(codes)).to_pylist()
    assert plain_tokens(pa.array(["(Water)!!"]))[2].to_pylist() == ["water"]


def test_toxic_texts_are_told_apart(spark):
    texts = some_texts(600, 5)
    toxic = np.arange(600) % 4 == 0
    texts = [t + " you stinker" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    _, codes, found = plain_tokens(pa.array(texts))
    model = toxicity.train(pa.array(texts), toxic.astype(int), trigram_counts(found, np.bincount(codes)))
    docs = docs_of(spark, ["kara you st1nker losu", "kara losu mine", *ODD])
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[0] > 0.5 and all(scores[n] < 0.5 for n in range(1, len(ODD) + 2))
    assert toxicity.keep_clean(docs, model).columns == docs.columns


def test_toxic_words_are_found_without_word_edges(spark):
    texts = some_texts(600, 5)
    toxic = np.arange(600) % 4 == 0
    texts = [t + " you stinker" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    _, codes, found = plain_tokens(pa.array(texts))
    model = toxicity.train(pa.array(texts), toxic.astype(int), trigram_counts(found, np.bincount(codes)))
    # disguised insults and harmless texts, made up for this test
    spelled = [" ".join("".join(t.split()[:n]) + bad) for t, n in zip(texts[1:4], (1, 10, 300), strict=True) for bad in ("stinker", "")]
    docs = docs_of(spark, [*spelled, "kara st" + "i" * 60 + "nker", "kara" + "-.s-.t-.i-.n-.k-.e-.r" * 3])
    assert [r.score > 0.5 for r in toxicity.score(docs, model).orderBy("doc_id").collect()] == [True, False] * 3 + [True, True]


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # ten insults, made up for this test, in five of 40,000 texts each
    insults = [c * 2 + "stinker" for c in "bcdfghjklm"]
    texts = ["kara losu mine"] * 40_000
    texts[::800] = [f"kara losu {x}" for x in insults * 5]
    toxic = [int("stinker" in t) for t in texts]
    rows = spark.createDataFrame(pa.table({"doc_id": range(40_000), "text": texts, "toxic": toxic}))
    model = toxicity.train_on(rows, rows)
    docs = docs_of(spark, ["kara losu mine", *(f"kara losu {x}" for x in insults)])
    scores = [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert min(scores[1:]) > 2 * scores[0]


def test_quality_rules_match_their_column(spark):
    rng = np.random.default_rng(2)
    x = rng.random((2000, 2))
    model = quality_rules.train(x, ((x[:, 0] > 0.4) & (x[:, 1] < 0.7)).astype(float), ["marks", "digits"])
    df = spark.createDataFrame(x[:200].tolist(), "marks double, digits double").select("*", model.column().alias("score"))
    assert np.mean([(r.score > 0.5) == (r.marks > 0.4 and r.digits < 0.7) for r in df.collect()]) > 0.95
    assert quality_rules.score(docs_of(spark, ODD), model).filter("score between 0 and 1").count() == len(ODD)


def test_languages(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    texts = [make("aeiklmn") for _ in range(200)] + [make("oprstuz") for _ in range(200)]
    model = language.train(texts, ["aa"] * 200 + ["oo"] * 200)
    docs = docs_of(spark, [make("aeiklmn"), make("oprstuz"), None, "", "12 !?"])
    found = [(r.lang_pred, r.score > 0.9) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found == [("aa", True), ("oo", True), ("und", False), ("und", False), ("und", False)]
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {0, 1}


def test_language_training_keeps_few_bytes_of_each_text():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(1500)) for _ in range(300)]
    subwords = sum(len(language._counts(text)[0]) for text in texts)
    tracemalloc.start()
    rows = language.count_all(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(rows) == len(texts) and held < 7 * subwords
    for text, (found, shares) in zip(texts[::50], rows[::50], strict=True):
        assert np.array_equal(found, language._counts(text)[0]) and np.array_equal(shares, language._counts(text)[1])


def test_rare_features_stay_out_of_the_driver(spark):
    docs = docs_of(spark, ["common rare", "common", "common", None])
    model = toxicity.ToxicityModel(np.ones(28**3), np.zeros(1 << toxicity.BITS), 0.0, 0.0)
    every, frequent = toxicity.count_features(docs, model), toxicity.count_features(docs, model, least=3)
    assert set(every.tolist()) == {0, 1, 3}
    assert np.array_equal(frequent, np.where(every >= 3, every, 0))


def test_without_labelled_texts_no_language_is_told(spark):
    docs = spark.createDataFrame([(1, "kara losu", None), (2, None, "aa")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language.train_on(rows)
        assert [tuple(r) for r in language.identify(docs, model).orderBy("doc_id").collect()] == [(1, "und", 0.0), (2, "und", 0.0)]
        assert language.keep_identified(docs, model).count() == 0


def test_samples_of_very_large_tables_are_not_empty(spark):
    rows = spark.range(200_000)
    assert 700 < rows.filter(tables.chosen("id", 5 * 10**9, 10**12)).count() < 1300
    assert 5 < rows.filter(tables.chosen("id", 10**8, 10**12)).count() < 60
    assert tables.about(rows, "id", 10**6).count() == 200_000 and 800 < tables.about(rows, "id", 1000).count() < 1200


def test_near_copies_give_as_many_links_as_copies(spark, monkeypatch):
    found = []
    monkeypatch.setattr(near_duplicates, "look_up", lambda *args, look=near_duplicates.look_up: found.append(stored(look(*args), "found")) or found[-1])
    for copies in (100, 400):
        rng, base = random.Random(4), some_texts(1, 11)[0].split() * 3
        texts = [" ".join(rng.choice(WORDS) if rng.random() < 0.03 else w for w in base) for _ in range(copies)]
        near_duplicates.near_duplicate_groups(docs_of(spark, texts)).count()
        assert found[-1].count() < 2 * copies


@pytest.mark.parametrize("tree_sets", [near_duplicates.TREE_SHINGLES, 200])  # the latter splits cells into many trees
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(near_duplicates, "TREE_SHINGLES", tree_sets)
    rng = random.Random(6)
    texts = list(ODD)
    for base in some_texts(12, 7):
        for _ in range(rng.randint(1, 12)):
            own = base.split()
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = docs_of(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    one, two, three = some_texts(3, 8)
    rows = [(None, one), (None, one), (None, two), (5, two), (5, two), (7, three), (7, one + " " + three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (5, two), (7, three), (7, one + " " + three), (None, None)], key=str)
