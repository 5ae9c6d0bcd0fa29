"""Document operators against plain Python on small texts made up for these tests.

The rows include null, empty and long texts, repeated rows, a null id and
columns whose names an operator uses itself.  All names, numbers, addresses
and insults are invented.
"""

import collections
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    token_lengths,
    toxicity,
)

SPLIT = re.compile(r"[^\x20\x09-\x0D]+").findall


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "té", "on"], k=rng.randint(1, 4))) for _ in range(n))


ITEM = made_up_text(900, 30)
LONG = made_up_text(1, 60_000)
TEXTS = [
    None, "", " \n\t", "one", "Shared line\nmine 1", "mail a.b@c.example.org or +1 (555) 010-9999\n shared LINE ",
    "4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256", "Under the GNU General Public License, version 3.\nshared line",
    "MIT License\nCC BY-NC 4.0", made_up_text(2, 300), made_up_text(2, 300) + " tail", made_up_text(3, 80) + " " + ITEM.upper() + " end",
    made_up_text(4, 12) * 9, LONG, "x" * 50_000, "9" * 20_000, "#### !!!! ****",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "gone", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "gone", 1), (None, "shared line", "gone", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxicity string, n_lines int")


def counted(df, *columns):
    return collections.Counter(map(tuple, df.select(*columns).collect()))


def test_shared_lines(docs):
    out = line_dedup.drop_shared_lines(docs, min_docs=3)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    want = collections.Counter()
    for r in docs.collect():
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if key(x) != "shared line"]
        text = r.text if len(kept) == len(lines) else "\n".join(kept)
        want[r.doc_id, text, len(lines), len(lines) - len(kept)] += 1
    assert counted(out, "doc_id", "text", "n_lines", "n_dropped") == want
    first = line_dedup.drop_shared_lines(docs.filter("doc_id is not null"), min_docs=3, keep_first=True)
    assert {r.doc_id for r in first.filter("n_dropped > 0").collect()} == {5, 7}


def test_columns_of_any_name_stay(spark):
    names = ["drop_bits", "_id", "_text_hash", "_kept", "_blocks", "_others", "_out"]
    rows = [(i, "shared line\nown %d" % i, *range(i, i + len(names))) for i in range(4)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = line_dedup.drop_shared_lines(table, min_docs=3)
    assert kept.columns == [*table.columns, "n_lines", "n_dropped"]
    assert sorted(map(tuple, kept.collect())) == [(i, f"own {i}", *rest, 2, 1) for i, _, *rest in rows]
    coded = pieces.encode_documents(table, pieces.read_model(), decode=True)
    assert sorted(tuple(r)[:-2] for r in coded.collect()) == rows and {r.decoded for r in coded.collect()} == {r[1] for r in rows}


def test_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert found[5].base_spans == "email:5:22,phone:26:43"
    assert found[6].base_spans == "ip:23:33,card:0:19"
    assert all(not found[i].spans for i in (0, 1, 14, 15))


def test_learned_identifiers_lead_to_further_patterns(spark):
    # all addresses and numbers are made up; no seed stands beside "membership" or "parcel"
    rows = [f"contact reader{i}@mail.example" for i in range(400)]
    rows += [f"{word} AC-{10_000 + i}" for i in range(30) for word in ("contact", "membership")]
    rows += [f"parcel PX-{20_000 + i}" for i in range(30)] + ["parcel AC-10000", "membership ZQ-77777"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans[len(rows) - 1] == "id:11:19"
    assert not any(spans[i] for i, text in enumerate(rows) if text.startswith("parcel"))


def test_license_scan(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[7].base_labels, found[7].labels, found[7].first_word) == ("gpl", "gpl,gpl-3", 2)
    assert (found[8].n_base, found[8].base_labels, found[8].labels) == (2, "cc-by,mit", "cc-by,cc-by-nc-4.0,mit")
    assert (found[0].n_words, found[0].first_word, found[0].score) == (0, None, 0.0)
    assert len(license_scan.signature_rules()) > 200


def test_license_versions_in_headings_and_file_headers(spark):
    header = (" * modify it under the terms of the GNU {}General Public License\n * as published by the Free Software Foundation{} "
              "version {}\n * of the License, or (at your option) any later version.")
    rows = {"GNU GENERAL PUBLIC LICENSE\n" + " " * 23 + "Version 2, June 1991": "gpl,gpl-2", header.format("", "; either", 2): "gpl,gpl-2",
            header.format("Lesser ", ", Inc.; either", 2.1): "lgpl-2.1", header.format("", ",", 3): "gpl,gpl-3",
            "GNU General Public License\n" + " " * 23 + "2 copies": "gpl"}
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == dict(enumerate(rows.values()))


@pytest.mark.parametrize("wrap", [" ", "\n            ", "\n// " + " " * 12, "\n # ", "\n *\n *     "])
def test_notices_are_found_however_their_lines_wrap(spark, wrap):
    notices = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy",
               "bsd": "Redistribution and use in source and binary forms, with or without modification",
               "apache-2.0": "you may not use this file except in compliance with the License.",
               "bsd-3-clause": "Neither the name of The Firm nor the names of its contributors may be used to endorse",
               "beerware": "beerware license", "public-domain": "released into the public domain"}
    rows = [(i, text.replace(" ", wrap)) for i, text in enumerate(notices.values())]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(notices))


def test_base_license_phrases_equal_a_word_by_word_scan(spark):
    rng = random.Random(6)
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    texts = [rng.choice([" ", "-", "\n * "]).join(rng.choices(["GNU", "general", "public", "license", "Apache", "CC", "by", "MIT", "é"], k=40)) for _ in range(200)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base, found[i].base_labels) == (len(words), len(places), ",".join(sorted({b for _, b in places})))
        assert (found[i].first_word, found[i].last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_pieces_equal_the_library(spark, docs):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_documents(docs, model, decode=True).collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert bytes(r.piece_ids) == struct.pack(f"<{len(ids)}I", *ids) and r.decoded == library.decode(ids)
    rng, codec = random.Random(5), pieces.PieceCodec(model)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "the", "ing", " ", "  ", "\n", "é", "中", "😀", "▁", "<s>", "0"], k=rng.randint(0, 12)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        ids = [rng.randrange(300) for _ in range(6)]
        assert codec.decode(struct.pack("<6I", *ids)) == library.decode(ids)
    lengths = [len(library.encode(r.text or "")) + 2 for r in docs.collect()]
    for r in token_lengths.context_limits(token_lengths.length_histogram(docs, model)).collect():
        assert (r.n_docs, r.n_longer) == (lengths.count(r.n_tokens), sum(n > r.n_tokens for n in lengths))
        assert (r.tokens_kept, r.total_tokens) == (sum(min(n, r.n_tokens) for n in lengths), sum(lengths))


def test_similar_documents(docs):
    found = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.similar_documents(docs).collect()}
    assert {(9, 9, 1), (10, 9, 1), (0, 0, 0), (1, 0, 0), (2, 0, 0), (11, 11, 0)} <= found
    assert near_duplicates.choose_bands(0.8, 0.9999) == (18, 4)


def test_links_across_blocks_are_each_counted_once(spark, monkeypatch):
    base = made_up_text(7, 400).split()
    rows = [(i, " ".join(base[:40 * i % 400] + [f"w{i}"] + base[40 * i % 400:])) for i in range(1, 10)]
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 900)
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(1, 8)} and sum(r.keep for r in found) == 1


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, made_up_text(901, 40)), (3, "too short"), (4, None)], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.start, r.similarity) for r in found] == [(11, 1, 80, 1.0)]


def test_changed_benchmark_passages_are_all_found(spark):
    # one word changed of 49 leaves 40 of 50 different shingles in common: 0.8 exactly
    items = [made_up_text(2000 + i, 49).split() for i in range(300)]
    changed = [" ".join([made_up_text(i, 20), *words[:5 + i % 39], "changed", *words[6 + i % 39:], made_up_text(i + 500, 20)]) for i, words in enumerate(items)]
    found = decontamination.benchmark_passages(
        spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found.collect()) == [(i, i, 20, 0.8) for i in range(300)]


def test_item_fingerprints_are_found_up_to_the_radius():
    items = [made_up_text(3000 + i, 12 + i % 30) for i in range(200)]
    index, rng = decontamination.ItemIndex(items, 0.8), random.Random(3)
    for i, print_ in enumerate(index.prints.tolist()):
        bits = sum(1 << b for b in rng.sample(range(64), index.radius))
        near = index._near(int(np.searchsorted(index.sizes, len(index.grams[i]))), np.array([print_ ^ bits], np.uint64), np.array([7]))
        assert 7 * len(items) + i in near


def test_best_windows_equal_a_comparison_of_every_window(spark):
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choices("ab", k=n))  # few different words, so shingles repeat
    items, texts = [draw(rng.randint(5, 40)) for _ in range(40)], [draw(rng.randint(0, 90)) for _ in range(40)]
    shingled = lambda t: [t[i:i + 5] for i in range(len(t) - 4)]
    want = {}
    for d, text in enumerate(map(shingled, texts)):
        for i, item in enumerate(map(shingled, items)):
            windows = [(collections.Counter(text[s:s + len(item)]), -s) for s in range(len(text))]
            score, start = max(((w & collections.Counter(item)).total() / (w | collections.Counter(item)).total(), s) for w, s in windows) if windows else (0, 0)
            if score >= 0.6:
                want[d, i] = -start, score
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
    found = decontamination.benchmark_passages(table(texts, "doc_id"), table(items, "item_id"), 0.6).collect()
    assert len(want) > 50 and {(r.doc_id, r.item_id): (r.start, r.similarity) for r in found} == want


def test_toxicity_matches_misspelled_words_and_generalises(spark):
    lexicon = toxicity.FuzzyLexicon(["blorfer", "snarg*"])
    assert [lexicon.match(w) for w in ("blorfer", "blorfr", "bloorfer", "blarfer", "blarfur", "snargling", "snaggle", "")] == [2, 1, 1, 1, 0, 2, 0, 0]
    # "blorfer" and "grunkle" are insults invented for this test
    rows = [(i, made_up_text(i, 40) + (f" you {('blorfer', 'grunkle')[i % 2]} {made_up_text(i + 500, 9)}" if i % 4 < 2 else ""), int(i % 4 < 2))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.filter("doc_id < 200"))
    scored = toxicity.score(table, model)
    wrong = scored.filter("doc_id >= 200").filter((F.col("toxicity") >= 0.7).cast("int") != F.col("toxic"))
    assert wrong.count() == 0
    assert toxicity.score(table, toxicity.fit(table, table.limit(0))).agg(F.max("toxicity")).first()[0] < 0.01


def test_language_model_counts(docs):
    held = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 3, F.lit(False)))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(r.doc_id, r.held_out, [*SPLIT((r.text or "").translate(lower)), None]) for r in held.collect()]
    seen = collections.Counter(w for _, out, words in rows if not out for w in words)
    n, v = sum(seen.values()), len(seen)
    want = collections.Counter((i, out, len(w), sum(x in seen for x in w), n, round(sum(np.log10((seen[x] + 1) / (n + v + 1)) for x in w), 3))
                               for i, out, w in rows)
    got = language_model.score_documents(held)
    assert collections.Counter((*r[:5], round(r.base_score, 3)) for r in got.collect()) == want
    assert got.filter("score > 0 or score is null").isEmpty()


def test_many_short_texts_in_one_partition_keep_their_own_scores(spark):
    table = spark.range(0, 70_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit(False).alias("held_out"),
                                                F.expr("array_join(array_repeat('word', cast(id % 3 as int)), ' ')").alias("text"))
    scored = language_model.score_documents(table)
    assert scored.count() == 70_000 and scored.filter("n_tokens != doc_id % 3 + 1 or score >= 0").isEmpty()


def test_packed_sequences_and_tries():
    values = np.sort(np.random.default_rng(3).integers(0, 2**63, 999, dtype=np.uint64))
    back, _ = language_model.unpack_increasing(np.frombuffer(language_model.pack_increasing(values), np.uint8))
    assert (back == values).all()
    trie = language_model.ShardTrie(language_model.ShardTrie.pack(
        np.array([3, 9], np.uint64), np.array([5, 2]), np.array([2, 0]), np.array([1, 7]), np.array([-1.0, -2.5])))
    assert trie.find(np.array([3, 4, 9, 10], np.uint64)).tolist() == [0, -1, 1, -1] and trie.counts.tolist() == [5, 2]
    assert np.allclose(trie.log_probability(np.array([0, 0, 1]), np.array([7, 2, 7])), [-2.5, 1, 1])


def test_quality_measures_and_bounds(docs):
    found = {r.doc_id: r for r in quality.measures(docs.withColumn("stratum", F.lit("x"))).collect()}
    words = SPLIT(TEXTS[12])
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert (found[12].n_words, found[12].n_repeat_words) == (len(words), len(repeated))
    assert (found[16].n_symbols, found[16].word_chars, found[0].n_words) == (8, 12, 0)
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert quality.upper_bound(3, 3, 0.05) == 1.0


def test_cutoffs_reject_few_good_documents_per_stratum(spark):
    # of the good documents, three in a hundred "noisy" ones have 0.6 symbols a word; "few" has too few to prove anything
    good = spark.range(10_050).selectExpr(
        "id as doc_id", "case when id < 5000 then 'clean' when id < 10000 then 'noisy' else 'few' end as stratum", "1 as quality",
        "if(id between 5000 and 9999 and id % 100 < 3, 60L, 0L) as n_symbols")
    bad = spark.range(20_000, 25_000).selectExpr("id as doc_id", "'clean' as stratum", "0 as quality", "500L as n_symbols")
    labelled = good.union(bad).selectExpr("*", "100L as n_words", "500L as word_chars", *[f"0L as {m}" for m in ("n_marks", "n_upper", "n_dup_lines", "n_repeat_words")])
    chosen = quality.choose_cutoffs(labelled.drop("quality"), labelled.select("doc_id", "quality"))
    strictest = {rule: float(cutoffs[-1]) for rule, (_, cutoffs) in quality.RULES.items()}
    assert chosen == {("clean", r): c for r, c in strictest.items()} | {("noisy", r): c for r, c in strictest.items()} | {("noisy", "symbols_per_word"): 1.0}
    assert labelled.filter(quality.passes(chosen)).groupBy("stratum", "quality").count().count() == 3


def test_pipeline_keeps_clean_documents_and_their_columns(spark, docs, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        now = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, scratch)
            assert now.columns == docs.columns
        kept = sorted(r.doc_id for r in now.filter("doc_id is not null").collect())
        assert kept == ([0, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14, 15, 16] if table is docs else [])
        assert corpus_pipeline.encode(spark, now, scratch).filter("not round_trip").isEmpty()
