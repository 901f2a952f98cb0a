"""The training-data operators against brute force, round trips and held-out rows."""

import io
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studylens.config import ensure_checkpoint_dir
from studylens.llm import (decontamination, graph, language_id, mixing, sharding, simhash, surrogates, token_counts,
                           token_files, toxicity, vector_search)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups(numbers, linked):
    """The smallest index that each index is linked with, by comparing all pairs."""
    root = list(range(len(numbers)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(numbers)):
        for j in range(i):
            if linked(numbers[i], numbers[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(numbers))]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held))
    found = language_id.predict_languages(docs.where(held), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("count", [2, 4, 6, 9, 40])
def test_codewords_are_apart(count):
    codes = language_id.codewords(count)
    distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(distances) >= (1 if count == 2 else 2 if count < 4 else 3)


def test_simhash_of_known_texts():
    def plain(text):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [simhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng = random.Random(3)
    for n in (0, 1, 2, 3, 4, 50, 700):
        text = " ".join(rng.choice(["Some", "words", "Ärger", "x,", "\n"]) for _ in range(n))
        assert simhash.simhash(simhash.shingle_hashes(text, 3)) & (1 << 64) - 1 == plain(text)


@pytest.mark.parametrize("bits, crowd", [(0, 1000), (1, 1000), (2, 1000), (2, 2), (3, 1000), (3, 2)])
def test_similar_prints_match_all_pairs(spark, bits, crowd):
    ensure_checkpoint_dir(spark)
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(200):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = {r["node"]: r["root"] for r in graph.components(simhash.similar_prints(table, bits, crowd)).collect()}
    expected = groups(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
    assert [roots.get(p, p) for p in prints] == [prints[i] for i in expected]


def test_components_of_a_long_chain(spark):
    ensure_checkpoint_dir(spark)
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 901)], "a long, b long")
    found = dict(graph.components(links).collect())
    assert found == dict.fromkeys(range(300), 0) | {900: 900, 901: 900}


def test_piece_counts_match_longest_match():
    pieces = {"▁", "▁a", "a", "b", "ab", "abc", "bcd", "cde", "▁abcd", "dex", "ß"}
    counter, rng = token_counts.PieceCounter(pieces), random.Random(2)
    for _ in range(3000):
        word = "▁" + "".join(rng.choice("abcdexß日") for _ in range(rng.randrange(12)))
        count = at = 0
        while at < len(word):
            size = next((n for n in range(5, 0, -1) if word[at:at + n] in pieces and at + n <= len(word)), 0)
            count += 1 if size else len(word[at].encode())
            at += size or 1
        assert counter.count(word) == count, word


def test_toxic_rows_held_out(spark):
    # Made up for the test: nonsense words, some of which stand for insults.
    rng = random.Random(4)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(500)]
    insults = ["zuxa", "zuxi", "quazzo"]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(5, 80))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), "en", int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 450").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 450"), model).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in found]
    assert np.mean(right) > 0.95


def test_shards_are_even_and_few_rows_move(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = sharding.assign_shards(docs, 8).collect()
    for shards, rows in ((8, before), (7, sharding.assign_shards(docs, 7).collect())):
        counts = Counter(r["shard"] for r in rows)
        assert len(counts) == shards and max(counts.values()) - min(counts.values()) <= 1
        assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in counts.items())
    new = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 9).collect()}
    assert np.mean([new[r["doc_id"]] != r["shard"] for r in before]) < 0.25


def test_overflow_goes_on_clockwise():
    arcs = [(0, 9, [0, 1, 2]), (10, 19, [1, 2, 0]), (20, 29, [2, 0, 1])]
    runs = sharding.fill(arcs, {0: 7, 1: 1, 2: 1}, [3, 3, 3])
    assert [(r["arc"], r["low"], r["high"], r["shard"], r["slot"]) for r in runs] == [
        (0, 0, 3, 0, 0), (1, 0, 1, 1, 0), (2, 0, 1, 2, 0), (0, 3, 5, 1, 1), (0, 5, 7, 2, 1)]


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(6)
    sizes = {f"s{i:02}": rng.choice([3, 50, 1000, 20_000]) for i in range(12)} | {None: 70}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                                  (5.0, 2.0, 1.0), 1.5, 2.0).collect()
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / sum(weights[s] for s in names if s not in full)
        over = {s for s in names if s not in full and weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert {r["source"]: r["target"] for r in found} == pytest.approx(
        {s: 2 * sizes[s] if s in full else weights[s] * level for s in names})


def test_mix_takes_the_targets_evenly(spark, sf001):
    pieces = mixing.mix_sources(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    taken = pieces.groupby(["target", "source_size"]).words.sum()
    assert np.allclose(taken, taken.index.get_level_values("target"), rtol=0.01)
    per_row = pieces.groupby(["doc_id", "size"]).words.sum().reset_index()
    assert (per_row.words <= 2 * per_row["size"]).all()
    # Any tenth of the mix holds the sources in nearly the same shares.
    used = pieces[pieces.words > 0]
    parts = used.groupby([used.slot * 10 // (1 << 16), "target", "source_size"]).words.sum().unstack(0)
    assert (parts.max(axis=1) < 1.1 * parts.mean(axis=1)).all()


def test_encoder_equals_the_tokenizer():
    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    # Made up for the test: words that tokenizers split in odd ways.
    for text in ["", " ", "Don't  STOP,\tit's 42nd_street!!", "Ärger İstanbul ǅ ß ΑΣ Σ日本 éx\u0085y\xa0z", "a<|endoftext|>b",
                 "x" * 500, "  \x1c ﻿¬¡ÿ", "we'll they'RE 'tis ''s"]:
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_token_files_read_only_what_is_asked():
    documents = [(7, b"abcd" * 1000), (None, b""), (9, b"wxyz")]
    out = io.BytesIO()
    assert token_files.write_file(out, documents) == (3, 1001)
    tokens = token_files.TokenFile(io.BytesIO(out.getvalue()))
    assert tokens.ids(tokens.find(9)[0]) == b"wxyz" and tokens.ids(0) == documents[0][1]
    damaged = bytearray(out.getvalue())
    damaged[tokens.starts[2] + 9] ^= 1
    tokens = token_files.TokenFile(io.BytesIO(bytes(damaged)))
    assert tokens.ids(0) == documents[0][1]
    with pytest.raises((ValueError, token_files.zstandard.ZstdError)):
        tokens.ids(2)


def test_token_index_matches_whole_texts(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    token_files.write_tokens(docs, f"{tmp_path}/tokens", vocabulary("word_bpe_49k.json"))
    tokenizer, start, expected = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0, []
    for key, text in sorted((r["doc_id"], r["text"] or "") for r in docs.collect()):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        expected.append((key, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.read_index(spark, f"{tmp_path}/tokens").orderBy("start").collect()] == expected


def test_reparameterised_questions(spark):
    # Made up for the test.
    form = "{0} has {1} apples and gives {2} apples to {3}. How many does {0} have now, if each weighs {4} and {3} eats {2}?"
    items = spark.createDataFrame([(1, form.format("Anna", 12, 5, "Peter Smith", "80 g"))], "item_id long, text string")
    texts = ["Well. " + form.format("Maria", 30, 7, "Paul", "95 kg") + " So.", form.format("Anna", 12, 5, "Peter Smith", "80 g").upper(),
             form.format("Maria", 30, 7, "Paul", "95 kg").replace("eats 7", "eats 9").replace("does Maria", "does Jane"),
             "Anna has 12 apples and gives them away. How many does she have now?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["changed"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: 6, 1: 0}


def test_copies_of_items_with_many_numbers(spark):
    # Made up for the test.
    texts = ["Find the next number: 2, 4, 8, 16, 32, 64, 128", "What is 12 + 7 + 3 + 4 + 9?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [f"Here is one. {t} Think first." for t in texts] + ["What is 1 + 2 + 5 + 6 + 8?"]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert sorted(map(tuple, decontamination.find_leaks(docs, items).collect())) == [(0, 0, 1.0, 0), (1, 1, 1.0, 0)]


def test_short_items_and_scripts_without_spaces(spark):
    # Made up for the test.
    texts = ["Who wrote Don Quixote?", "Name Johann Sebastian Bach, Georg Friedrich Handel", "小明有3个苹果,又买了5个。一共有几个?", "谁写的?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = ["Question " + texts[0] + " Cervantes.", "so: " + texts[1].lower() + " and others", "问题:" + texts[2].replace("3", "7") + "答案",
            "这本书是" + texts[3] + "我不知道", "Who wrote the Don?"]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = sorted(map(tuple, decontamination.find_leaks(docs, items).collect()))
    assert found == [(0, 0, 1.0, 0), (1, 1, 1.0, 0), (2, 2, 1.0, 1), (3, 3, 1.0, 0)]


def test_values_that_coincide(spark):
    # Made up for the test.
    short = "a farmer has {} apples in a basket and then picks {} more from the old tree"
    long = short + " before noon while the sheep sleep under a wide grey sky and nobody else is near the house or the barn at {}"
    items = spark.createDataFrame([(1, short.format(3, 5)), (2, long.format(3, 5, 5))], "item_id long, text string")
    docs = spark.createDataFrame([(1, short.format(4, 4)), (2, long.format(4, 6, 7))], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (2, 2)}


def test_names_that_open_sentences(spark):
    # Made up for the test.
    form = "{0} has {1} apples. {0} buys {2} more apples at the market. How many apples does {0} have now?"
    items = spark.createDataFrame([(1, form.format("Tom", 3, 5))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Well. " + form.format("Anna", 8, 6))], "doc_id long, text string")
    assert list(map(tuple, decontamination.find_leaks(docs, items).collect())) == [(1, 1, 1.0, 3)]


def test_scattered_windows_are_no_leak(spark):
    # Made up for the test.
    item = "red birds sing very early when cold winter rain has finally stopped falling here again"
    a, b, c = item.split()[:5], item.split()[5:10], item.split()[10:]
    other = "so they say and nothing else was ever heard of it".split()
    texts = [[*c, *other, *b, *other, *a], [*a, *other * 50, *b, *other * 50, *c], [*a, "and", "then", *b, *c], [*a, *b, *c]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {2, 3}


def test_literal_leaks(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    flat = {r["doc_id"]: " ".join(r["text"].split()) for r in docs.collect()}
    expected = {(d, r["item_id"]) for r in items.collect() for d, t in flat.items() if " ".join(r["text"].split()) in t}
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == expected


def test_surrogates_are_distinct_and_keep_their_form(spark):
    ensure_checkpoint_dir(spark)
    # Made up for the test: short forms, so that many surrogates collide.
    values = [("email", f"{c}@{d}.de") for c in "abcdefghij" for d in "klmnopqrst"] + [("name", "Anna Berg"), ("name", "Иван Белов")]
    table = spark.createDataFrame(values, "kind string, value string")
    tries = {(r["kind"], r["value"]): r["attempt"] for r in surrogates.collisions(table, b"k").collect()}
    new = [surrogates.surrogate(v, k, b"k", tries.get((k, v), 0)) for k, v in values]
    assert tries and len(set(new)) == len(values) and not set(new) & {v for _, v in values}
    assert new[-2].split()[0] in surrogates.NAMES["latin female"] and new[-1].split()[0] in surrogates.NAMES["cyrillic male"]


def test_personal_data_goes_and_the_rest_stays(spark):
    # Made up for the test.
    text = "Ask {} at {} or {}, card {}, host {}. Version 2.0 of 3,500 pages."
    private = ["Maria Lopez", "+1 (988) 555-2485", "m.lo@mail.example.com", "4041894974608795", "42.144.35.254"]
    docs = spark.createDataFrame([(1, text.format(*private)), (2, text.format(*private)), (3, "Plain text.")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, b"k").collect()}
    assert found[1]["text"] == found[2]["text"] and found[1]["replaced"] == 5 and found[3]["text"] == "Plain text."
    assert not any(p in found[1]["text"] for p in private)
    assert found[1]["text"].startswith("Ask ") and found[1]["text"].endswith(". Version 2.0 of 3,500 pages.")


def test_names_by_context_and_single_mentions():
    # Made up for the test.
    text = ("Dear Xaver,\nJennifer Smith met Dr. Okonkwo and Alice von Berg. Smith left; Jennifer's car and BERG stayed. Marie était là."
            "\nKind regards,\nZelda O'Brien")
    new, n = surrogates.replace_entities(text, lambda v, k: surrogates.surrogate(v, k, b"k"))
    assert n == 8 and not any(p in new for p in ["Xaver", "Jennifer", "Smith", "Okonkwo", "Alice", "Berg", "BERG", "Zelda", "Brien"])
    first, family = new.split("\n")[1].split(" ")[:2]
    assert f"{family} left; {first}'s car" in new and "Marie était là." in new


@pytest.mark.parametrize("kind, before, value", [
    # Made up for the test.
    *[("phone", "call ", v) for v in ("01 42 68 53 00", "030 1234567", "212 555 0123", "(089) 123456", "612 34 56 78", "020 7946 0958")],
    *[("ip", "host ", v) for v in ("2001:db8::8a2e:370:7334", "fe80::1", "2001:db8:0:0:1:0:0:1", "::ffff:10.1.2.3", "10.1.2.3")],
    *[("secret", b, "s3cr3tv4lue") for b in ('token="', "api_key: ", "PASSWORD = '", '"client_secret": "', "password=")]])
def test_forms_of_personal_data(kind, before, value):
    text = f"Then {before}{value}" + (before[-1] if before[-1] in "'\"" else "") + " at 12:30:45 on 2024-01-02."
    assert [(text[a:b], k) for a, b, k in surrogates.entities(text)] == [(value, kind)]
    new = surrogates.surrogate(value, kind, b"k")
    assert new != value and [k for *_, k in surrogates.entities(text.replace(value, new))] == [kind]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(c, 0.2, (150, 6)) for c in (-1, 0, 2)] + [np.ones((60, 6))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, size=40).collect()
    whole = np.floor(vectors.astype(np.float64) * 1024)
    expected = []
    for q in range(0, len(rows), 20):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:7]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected


def test_search_where_half_of_the_vectors_are_equal(spark):
    rng = np.random.default_rng(3)
    whole = np.concatenate([np.full((200, 5), 2), rng.integers(-3, 4, (200, 5))])
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(whole)]
    # Repeated rows count once.
    table = spark.createDataFrame(rows + rows[150:250], "vec_id long, embedding array<double>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 7 == 0, k=5, size=16).collect()
    expected = []
    for q in range(0, len(rows), 7):
        best = sorted((-int(whole[i] @ whole[q]) * 1024 ** 2, i) for i in range(len(rows)) if i != q)[:5]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected


def test_language_sample_does_not_grow_with_the_number_of_languages(spark, monkeypatch):
    seen, draw = [], language_id.draw

    def counted(*args):
        sample = draw(*args)
        seen.append(sample.count())
        return sample

    monkeypatch.setattr(language_id, "draw", counted)
    for count in (5, 60):
        rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("l"), F.col("id") % count).alias("lang"),
                                        F.concat(F.lit("some words "), "id").alias("text"))
        language_id.train(rows, per_language=100, most=500)
    assert len(seen) == 2 and all(400 < n < 600 for n in seen)


def test_language_model_is_fitted_outside_the_driver(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "en" if i % 2 else "de", "the cat and the dog" if i % 2 else "der hund und die katze")
                                  for i in range(40)], "doc_id long, lang string, text string")
    driver, fit = os.getpid(), language_id._fit

    def fit_elsewhere(*args):
        assert os.getpid() != driver
        return fit(*args)

    monkeypatch.setattr(language_id, "_fit", fit_elsewhere)
    model = language_id.train(rows)
    found = language_id.predict_languages(rows, model).join(rows, "doc_id")
    assert found.where("lang_pred = lang").count() == 40
