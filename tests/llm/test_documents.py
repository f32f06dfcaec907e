"""Document operators on small tables that hold every odd case. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultline.llm import language, letters, packing, perplexity, pieces, quality_rules, shards, simhash, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, length long, path string"
ENGLISH = "the old river runs under the stone bridge and the people of the town walk home in the evening rain".split()
GERMAN = "der alte fluss fließt unter der steinernen brücke und die leute der stadt gehen abends im regen nach hause".split()


def sentence(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n)) + "."


ODD = [None, "", " \n\t ", "word", "one two", "a b, c.\nA B, c.", "same text here", "same text here", "x" * 9000,
       "wort " * 6000, "1234 5678", "İstanbul Σας ΣΑΣ. é 你好，世界 🙂", "don't it's <|endoftext|> 3,5%", "  odd\x85space",
       sentence(ENGLISH, 300, 1), sentence(GERMAN, 300, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", 0.5, i, "p") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.tokenizer_file())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids + [tokens.END]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_fill_sequences_without_gaps(docs, none, library):
    cut = packing.cut_into_pieces(docs, tokens.tokenizer_file(), capacity=64)
    packed = packing.pack(cut, capacity=64)
    rows = packed.collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = Counter()
    for r in docs.collect():
        ids = ids_of(library, r.text)
        expected.update((r.doc_id, k // 64, k, len(ids[k:k + 64]), crc(ids[k:k + 64])) for k in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in rows) and texts
    assert packing.pack(packing.cut_into_pieces(none, tokens.tokenizer_file())).count() == 0


def test_letters_before_punctuation_match_the_library(library):
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    words = ["ŞİMDİ.", "a" + "\u0300.", *(f"a{c}{mark}" for c in letters for mark in ".,")]
    expected = library.encode_batch(words, add_special_tokens=False)
    found = tokens.WordEncoder(tokens.tokenizer_file()).encode(words)
    assert [w for w, ids, e in zip(words, found, expected) if ids.tolist() != [*e.ids, tokens.END]] == []


def test_words_learned_by_their_cores_match_the_library(library):
    rng = random.Random(4)
    words = ["x<|endoftext|>", "don't!!", "A", "\u00c9T\u00c9.!!", *("".join(rng.choices("aEs\u00e9\u00c0\u00df\u00ff\u0130\u01320'_.,!?#$%&*|>\u0301", k=rng.randint(1, 8))) for _ in range(20000))]
    found = tokens.WordEncoder(tokens.tokenizer_file()).encode(words)
    expected = library.encode_batch(words, add_special_tokens=False)
    assert [w for w, ids, e in zip(words, found, expected) if ids.tolist() != [*e.ids, tokens.END]] == []


def test_neighbours_that_no_piece_joins_are_searched_apart():
    codec = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL))
    searched, search = [], codec.search
    codec.search = lambda part: searched.append(part) or search(part)
    codec.encode("there### there\nthere$$$")
    assert searched.count("\u2581there") == 1


def test_two_pieces_replace_a_loose_one():
    # 6 leaves a gap of 4; 5 and 5 fill the bin that 6 alone does not.
    assert packing.plan_bins({6: 1, 5: 2}, 10)[0] == (1, [5, 5])


def test_shards_return_every_document(docs, none, library, spark):
    folder = shards.write_shards(docs, tokens.tokenizer_file())
    stored = shards.read_shards(spark, folder)
    got = Counter((r.doc_id, r.n_tokens, r.ids_crc32, tuple(r.ids)) for r in stored.collect())
    assert got == Counter((r.doc_id, len(ids := ids_of(library, r.text)), crc(ids), tuple(ids)) for r in docs.collect())
    placed = sorted((r.start, r.n_tokens, -1 if r.doc_id is None else r.doc_id) for r in shards.number_documents(stored.drop("ids")).collect())
    assert [s for s, _, _ in placed] == np.cumsum([0, *(n for _, n, _ in placed)])[:-1].tolist()
    assert [d for _, _, d in placed] == sorted(d for _, _, d in placed)
    assert shards.read_shards(spark, shards.write_shards(none, tokens.tokenizer_file())).count() == 0


def test_perfect_hash_finds_keys_and_turns_others_away():
    keys = np.unique(np.random.default_rng(5).integers(-10**12, 10**12, 3000))
    shard = shards.Shard.from_bytes(shards.Shard.build(keys.tolist(), [np.array([k % 60000]) for k in range(len(keys))]).to_bytes() + b"\n")
    assert shard.find(keys).tolist() == list(range(len(keys)))
    assert (shard.find(keys + 10**13) >= 0).mean() < 0.001


def groups_by_comparison(prints, bits):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def test_near_duplicates_match_direct_comparison(docs, none):
    rows = simhash.group_near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (texts[r.doc_id] or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"
    known = sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id)
    roots = groups_by_comparison([int(r.fingerprint, 16) for r in known], 2)
    assert [r.component_id for r in known] == [known[i].doc_id for i in roots]
    assert simhash.group_near_duplicates(none).count() == 0


def test_crowded_keys_lose_no_link(spark):
    # A crowd around one value, far over the number compared in pairs, and scattered pairs.
    rng = random.Random(3)
    base = rng.getrandbits(64)
    prints = {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    for _ in range(80):
        value = rng.getrandbits(64)
        prints |= {value, value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))}
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    links = simhash.near_pairs(table, 2)
    from faultline.llm.components import connected_components

    component = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    roots = groups_by_comparison(prints, 2)
    ours = [component.get(p, p) for p in prints]
    assert len(set(zip(ours, roots))) == len(set(ours)) == len(set(roots))


def test_language_of_held_out_sentences(spark, docs, none):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL)
    train = spark.createDataFrame([(sentence(w, 40, i), l) for i in range(20) for w, l in ((ENGLISH, "en"), (GERMAN, "de"))], "text string, lang string")
    model = language.fit(train, model_file)
    found = {r.text: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert found[ODD[14]][0] == "en" and found[ODD[15]][0] == "de"
    assert found[None] == found[""] == found["1234 5678"] == ("und", 0.0)
    assert language.identify(docs, language.fit(none, model_file)).where("lang_pred <> 'und'").count() == 0


def test_forward_sum_matches_all_segmentations():
    model = language.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL))
    rng = np.random.default_rng(1)
    chance = rng.uniform(1e-4, 1e-3, (model.other + 1, 2))

    def total(word):
        ways = [np.ones(2)]
        for end in range(1, len(word) + 1):
            ways.append(np.zeros(2))
            for start in range(end):
                at = np.searchsorted(model.hashes, np.uint64(language._hash(word[start:end])))
                if at < model.other and model.hashes[at] == np.uint64(language._hash(word[start:end])):
                    ways[end] = ways[end] + ways[start] * chance[at]
                elif end - start == 1:
                    ways[end] = ways[end] + ways[start] * chance[model.other]
        return np.log(ways[-1])

    words = ["river", "a", "brücke", "世界"]
    assert np.allclose(language.log_likelihoods(model, chance, words), [total("▁" + w) for w in words])


def test_perplexity_accepts_clean_and_refuses_noise(spark, docs, none):
    rows = [(i, sentence(ENGLISH, 60, i), "en") for i in range(200)] + [(900, "%#& $$ @@ " * 30, "en"), (901, None, "en"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = {r.doc_id: r for r in perplexity.classify(table, table.where("doc_id < 150").select("doc_id")).collect()}
    assert all(rated[i].accepted for i in range(150)) and sum(rated[i].accepted for i in range(150, 200)) >= 45
    assert not any(rated[i].accepted for i in (900, 901, 902)) and rated[901].perplexity is None
    assert perplexity.classify(docs, none.select("doc_id")).where("accepted").count() == docs.where("length(text) > 0").count()
    assert perplexity.classify(none, none.select("doc_id")).count() == 0


def test_kneser_ney_is_a_distribution():
    counts = np.bincount(letters.trigrams("the cat sat on the mat, the cat ran"), minlength=letters.SYMBOLS ** 3)
    chance = np.exp(letters.kneser_ney(counts)).reshape(-1, letters.SYMBOLS)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-4) and chance.min() > 0


def slow_perplexity(trusted, text):
    """Five-symbol Kneser-Ney chances one symbol at a time, from plain counts."""
    def ring(t, n):
        codes = [int(letters.symbol_classes()[ord(c)]) for c in t + " "]
        return [tuple(codes[(i + k) % len(codes)] for k in range(n)) for i in range(len(codes))]

    counts = {5: Counter(g for t in trusted for g in ring(t, 5))}
    for n in (4, 3):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    threes = np.zeros((letters.SYMBOLS,) * 3, np.int64)
    for g, n in counts[3].items():
        threes[g] = n
    lowest = np.exp(letters.kneser_ney(threes)).reshape(threes.shape)
    off = {n: letters.discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)]) for n in (4, 5)}

    def chance(g):
        if len(g) == 3:
            return lowest[g]
        after = [c for other, c in counts[len(g)].items() if other[:-1] == g[:-1]]
        if not after:
            return chance(g[1:])
        cut = [off[len(g)][min(c, 3) - 1] for c in after]
        n = counts[len(g)][g]
        return (n - (off[len(g)][min(n, 3) - 1] if n else 0) + sum(cut) * chance(g[1:])) / sum(after)

    return np.exp(-np.mean([np.log(chance(g)) for g in ring(text, 5)]))


@pytest.mark.parametrize("slots", [perplexity.SLOTS, (7, 5)])
def test_perplexity_is_that_of_plain_counts(spark, slots):
    trusted = [sentence(ENGLISH, 12, i) for i in range(6)] + ["", None, "a"]
    texts = [trusted[0], sentence(ENGLISH, 9, 50), "the", "x", "%$ qqq the river", "ß" * 9]
    schema = "text string, lang string"
    model = perplexity.fit(spark.createDataFrame([(t, "en") for t in trusted], schema), slots=slots)
    found = perplexity.add_perplexity(spark.createDataFrame([(t, t) for t in [*texts, None, ""]], "text string, lang string"), model)
    found = {r.lang: r.perplexity for r in found.collect()}
    assert found.pop(None) is None and found.pop("") is None
    plain = [t for t in trusted if t]
    assert np.allclose([found[t] for t in texts], [slow_perplexity(plain, t) for t in texts], rtol=1e-4)


def test_toxicity_finds_disguised_words(spark, docs, none):
    rows = [(i, sentence(ENGLISH, 30, i) + (" you grumblehead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grams = letters.fit(table)
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), grams)
    plain = "the people walk home "
    texts = [plain, plain + "grumblehead", plain + "grumbl3head", plain + "g r u m b l e h e a d", plain + "gruuuumblehead", None]
    found = {r.text: r.predicted for r in toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert [found[t] for t in texts] == [0, 1, 1, 1, 1, 0]
    assert toxicity.score(docs, model).count() == docs.count()
    untaught = toxicity.fit(none, none.selectExpr("doc_id", "1 as toxic"), grams)
    assert toxicity.score(docs, untaught).where("score <> 0.5").count() == 0


def test_every_toxic_word_has_a_weight(spark, docs):
    # Hundreds of insults, made up for the test, each in a few texts.
    insults = ["".join(random.Random(i).choices("bdgklmnprstvz", k=2)) + f"{random.Random(-i).choice('aeiou')}k" + "".join(
        random.Random(i + 999).choices("aeioumnrst", k=5)) for i in range(400)]
    rows = [(i, sentence(ENGLISH, 20, i) + (f" {insults[i // 2 % 400]}" if i % 2 else ""), i % 2) for i in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), letters.fit(docs))
    texts = spark.createDataFrame([(f"the people {w}",) for w in insults] + [("the people walk",)], "text string")
    found = [r.predicted for r in toxicity.score(texts, model).collect()]
    assert sum(found[:-1]) == 400 and not found[-1]


def test_regression_reaches_the_least_loss():
    rng = np.random.default_rng(5)
    x = rng.poisson(0.5, (400, 6)).astype(float)
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [2, -1, 0, 1, 0.5, 0] - 1)))).astype(float)
    rows, columns = np.nonzero(x)
    found = toxicity.logistic_regression(rows, columns, x[rows, columns], y, np.zeros(7))
    slope = np.column_stack([x, np.ones(400)]).T @ (1 / (1 + np.exp(-(x @ found[:-1] + found[-1]))) - y) + [*found[:-1], 0]
    assert np.abs(slope).max() < 1e-2


def test_toxic_words_set_apart_anywhere_in_a_sentence(spark):
    # Labelled sentences and insults are made up for the test.
    ends = [" what a loser", " you idiot", " you scum", " what shit", *[" what a day", " you know"] * 4]
    rows = [(i, sentence(ENGLISH, 30, i) + ends[i % 12], int(i % 12 < 4)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), letters.fit(table))
    toxic = ["the i d i o t.", "what a l o s e r", "what a l o s e r in the town", "s h ! t", "the s c u m. and rain", "an i-d-i-o-t, a  s c u m"]
    clean = ["what a r i v e r", "a b r i d g e.", "what a - a day", "1 2 3 4 5"]
    found = {r.text: r.predicted for r in toxicity.score(spark.createDataFrame([(t,) for t in toxic + clean], "text string"), model).collect()}
    assert [t for t in found if found[t]] == [t for t in found if t in toxic]
    channel = toxicity.Channel(model.table, model.words)
    assert [w for item in toxicity.written_words("What a l o s e r.") for w in channel.restore(item)] == ["what", "a", "loser"]


def test_long_rows_of_digits_hold_no_task_up(spark, docs):
    words = toxicity.common_words(docs)
    channel = toxicity.Channel(letters.fit(docs), words)
    rng = random.Random(1)
    digits = " ".join(rng.choices("0123456789", k=100_000))
    mixed = " ".join(rng.choices("0134578abcdeilst", k=3_000))
    began = time.process_time()
    assert [w for item in toxicity.written_words(digits) for w in channel.restore(item)] == []
    assert [w for item in toxicity.written_words(f"{digits} b r i d g e {digits}") for w in channel.restore(item)] == ["bridge"]
    assert [w for item in toxicity.written_words(mixed) for w in channel.restore(item)]
    assert time.process_time() - began < 20


def test_common_words_are_taken_by_frequency(spark):
    table = spark.createDataFrame([("A a a b b, c c",), ("d e f",)], "text string")
    assert [[*toxicity.common_words(table, most)] for most in (1, 2, 3, 5, 9)] == [["a"], ["a"], ["a", "b", "c"], ["a", "b", "c"], [*"abcdef"]]


def test_streamed_pieces_are_those_of_the_library(docs, none):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL)
    codec, library = pieces.PieceCodec(model_file), SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    texts = ["Hello", " ", " " * 100, "ab" * 5000, *filter(None, ODD)]
    for _ in range(600):
        parts = rng.choice([["the", "ing", " ", "  ", "é", "\n", "x1", "🙂", ".", "tion"], [*"ab  "], [*"there is"]])
        texts.append("".join(rng.choices(parts, k=rng.randint(1, 120))))
    for text in texts:
        marked = "▁" + text.replace(" ", "▁")
        assert [i for part in codec.search(marked) for i in part] == codec.encode(text).tolist() == library.encode(text)
    assert all(codec.decode(codec.encode(text)) == text for text in ("▁", "a▁b ▁▁ c▁", "▁ ▁"))
    rows = pieces.encode_texts(docs, model_file).collect()
    assert len(rows) == docs.count() and all(r.restored and r.n_pieces == len(r.piece_ids) for r in rows)
    assert all(r.piece_ids == library.encode(r.text or "") for r in rows)
    assert pieces.encode_texts(none, model_file).count() == 0


def test_quality_counts_match_plain_python(docs, none):
    rows = quality_rules.judge(quality_rules.add_counts(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(quality_rules.add_counts(none)).count() == 0


def test_quality_limits_follow_the_group(spark):
    # Source b always has many symbols; in source a they are out of place.
    def text(seed, symbols):
        return " ".join(w + ("#" if i % 4 == 0 and symbols else "") for i, w in enumerate(f"w{random.Random(seed * 999 + k).randrange(9999)}" for k in range(80)))

    rows = [(i, text(i, False), "en", "a") for i in range(300)] + [(1000 + i, text(i, True), "en", "b") for i in range(300)] + [(5000, text(7, True), "en", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.add_counts(table)).collect()}
    assert not kept.pop(5000) and all(kept.values())


def test_limits_of_a_small_group_move_gradually(spark):
    # Every other source has plain words; the words of source b are longer by far.
    def table(n):
        rows = [("en", "a", 5.0)] * 3000 + [("en", "b", 30.0)] * n
        return spark.createDataFrame(rows, "lang string, source string, size double").selectExpr(
            "lang", "source", "100L as n_words", "cast(100 * size as long) as word_chars", "0L as n_symbols", "0L as n_dup_lines", "0L as n_repeat_words")

    limits = [quality_rules.limits_by_group(quality_rules.features_of(table(n))).where("_source = 'b'").first().limits[-1] for n in (1, 100, 199, 201, 5000)]
    assert limits == sorted(limits) and 6 < limits[0] < 7 and 31 < limits[-1] < 32 and limits[3] - limits[2] < 0.1
