"""Jobs over text against plain Python versions and known cases.  All texts, names
and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from turnout.llm import (byte_bpe, decontamination, language_id, line_dedup, packing, pseudonyms, quality_model,
                         quality_rules, set_join, url_filter)

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "One two", "é ß 漢字 🙂 x", "a b c\x1cd", "same line here\nsame line here\n\nsame line here"]


def words(rng, n, stock=4000):
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


def table(spark, texts, **more):
    rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_quality_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = ODD + [words(rng, n, 30).replace("w1 ", "#|w1\n") for n in (2, 3, 60, 400)] + ["a a a a"]
    got = {row.doc_id: row for row in quality_rules.judge_quality(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        runs = [tuple(found[j:j + 3]) for j in range(len(found) - 2)]
        repeated = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (row.base_failed and row.kept)


def test_compression_bands_reject_repetition_and_noise(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choice("aeiou" if i % 2 else "lmnrst") for i in range(rng.randint(2, 7))) for _ in range(600))
    noise = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ ") for _ in range(6000))
    rows = quality_rules.judge_quality(table(spark, [prose, "buy this now " * 500, noise])).orderBy("doc_id").collect()
    assert [row.band_failed for row in rows] == [False, True, True]


def test_long_runs_of_noise_in_clean_text_are_rejected(spark):
    rng = random.Random(12)
    # Made-up prose and noise.
    stock = ["".join(rng.choice("aeiou" if i % 2 else "lmnrst") for i in range(rng.randint(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choices(stock, k=20000))
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=20000))
    texts = [prose[:40000], prose[:5000], prose[:4100], prose[:22000] + noise[:18000], prose[:80000] + noise[:13000],
             prose[:4096] + noise[:3000]]
    rows = quality_rules.judge_quality(table(spark, texts)).orderBy("doc_id").collect()
    assert [row.band_failed for row in rows] == [False, False, False, True, True, True]


def test_url_rules_and_terms(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {"https://a.EXAMPLE.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
            "http://b.com": ("b.com", "", None, "allow"), "http://casino.org/": ("casino.org", "/", None, "block"),
            "http://casinos.org/free": ("casinos.org", "/free", None, "allow"),
            "http://free-bets.org?a": ("free-bets.org", "", None, "block"), "free": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_everyday_words_do_not_block_urls(spark):
    # Made-up addresses.
    harmless = ["/farm/free-range-eggs", "/track/how-to-win", "?click=1&track=2", "/en/buy-bread-online", "/essex/adults",
                "/gratis/geld-sparen", "/sale?offer=1", "/news/gambling-law", "/musique-gratuit/argent", ""]
    unwanted = ["/cheap-pills", "/gratis/sportwetten", "/FREE-BETS", "/pr%C3%A9stamos-f%C3%A1cil", "/nude/dating", "/tragaperras"]
    pages = spark.createDataFrame(list(enumerate(f"http://a.org{end}" for end in harmless + unwanted)), "page_id long, url string")
    got = [r.verdict for r in url_filter.judge_urls(pages, {}).orderBy("page_id").collect()]
    assert got == ["allow"] * len(harmless) + ["block"] * len(unwanted)
    assert url_filter.judge_urls(pages.limit(0), {}).count() == 0


def test_encoding_equals_the_tokenizer_library_and_decodes(spark, ranks):
    rng = random.Random(3)
    odd = "ab  \n\t\r\x0b\x1c\x85\xa0　​'sdt1²Ⅷ漢🙂́ß!?-_"
    texts = ODD + ["a" * 3000, "=-" * 400, " " * 900 + "x"] + ["".join(rng.choices(odd, k=40)) for _ in range(300)]
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(table(spark, texts), ranks)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    assert {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, ranks).collect()} == {
        i: text or "" for i, text in enumerate(texts)}


def test_packing_loses_no_token_and_no_order(spark, ranks):
    rng = random.Random(4)
    texts = ODD + [words(rng, rng.choice((3, 40, 300))) for _ in range(60)]
    docs = table(spark, texts).coalesce(1)
    found = {}
    for row in packing.pack_documents(docs, ranks, row_tokens=128).collect():
        ids, places = np.frombuffer(row.token_ids, "<u2"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(places) == 128
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cumulative_lengths, row.cumulative_lengths[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            found[doc, at] = ids[a:b].tolist()
    joined = {}
    for (doc, at), ids in sorted(found.items()):
        assert len(joined.setdefault(doc, [])) == at
        joined[doc] += ids
    assert joined == {r.doc_id: r.ids for r in byte_bpe.encode_texts(docs, ranks).collect() if r.ids}


def test_texts_of_long_white_space_are_packed(spark, ranks):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 30_000, "c" * 1_500_000]
    packed = packing.pack_documents(table(spark, texts).coalesce(1), ranks).collect()
    sizes = Counter()
    for row in packed:
        for doc, a, b in zip(row.doc_ids, row.cumulative_lengths, row.cumulative_lengths[1:]):
            sizes[doc] += b - a
    assert sizes == {r.doc_id: len(r.ids) for r in byte_bpe.encode_texts(table(spark, texts), ranks).collect()}


def test_best_fit_takes_the_fullest_row_that_has_room():
    rng = random.Random(5)
    sizes = [rng.randint(1, 64) for _ in range(500)]
    rooms, expected = [], {}
    for piece in sorted(range(500), key=lambda i: (-sizes[i], i)):
        fitting = [(room, row) for row, room in enumerate(rooms) if room >= sizes[piece]]
        if not fitting:
            rooms.append(64)
        rooms[min(fitting)[1] if fitting else -1] -= sizes[piece]
    rows = packing.best_fit(sizes, 64)
    assert sorted(64 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    stock = {name: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
             for name, letters in {"aa": "aeilmnorst", "bb": "ukzwyqxopé"}.items()}
    langs = [rng.choice(("aa", "bb")) for _ in range(300)]
    texts = [" ".join(rng.choices(stock[lang], k=30)) for lang in langs]
    docs = table(spark, texts, lang=langs)
    model = language_id.fit_language_filter(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language_id.predict_language(docs, model).collect()}
    assert np.mean([got[i].lang_pred == langs[i] for i in range(200, 300)]) > 0.98
    odd = language_id.predict_language(table(spark, [None, "", "12 !?", "é"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert all(0 <= r.score <= 1 for r in odd)


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(400)]
    texts = [words(rng, 40) if label else words(rng, 40).upper().replace(" ", "!! ") for label in labels]
    statistics = quality_model.document_statistics(table(spark, texts + ODD))
    known = spark.createDataFrame([(i, label) for i, label in enumerate(labels[:300])], "doc_id long, label int")
    model = quality_model.fit_quality(statistics, known)
    got = {r.doc_id: r.score for r in quality_model.score_quality(statistics, model).collect()}
    assert len(got) == 400 + len(ODD) and all(0 <= score <= 1 for score in got.values())
    assert all((got[i] > 0.5) == bool(labels[i]) for i in range(300, 400))


def test_edited_copies_of_items_are_found(spark):
    rng = random.Random(8)
    items = [words(rng, 40) for _ in range(20)]
    edited = items[3].split()
    edited[7:9] = ["new"]
    edited[25] = "other"
    texts = [words(rng, 200) for _ in range(50)] + [
        words(rng, 50) + " " + items[5].upper() + ", " + words(rng, 50), f"so {' '.join(edited)} then", None, ""]
    benchmark = spark.createDataFrame(list(enumerate([*items, None, "", "two words"])), "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 500):
        found = decontamination.find_leaks(table(spark, texts), benchmark, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(50, 5), (51, 3)}
    assert next(r for r in found if r.doc_id == 50)[3:] == (50, 90)


def test_copies_with_most_phrases_broken_are_found(spark):
    rng = random.Random(11)
    items = [" ".join(f"i{n}w{k}" for k in range(40)) for n in range(2)]
    broken = [" ".join(f"new{k}" if k % 5 == 2 else word for k, word in enumerate(item.split())) for item in items]
    # One item has a single edited copy, the other 100 of them and one whole copy.
    texts = [f"{words(rng, 30)} {text} {words(rng, 30)}" for text in (broken[0], items[1], *[broken[1]] * 100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.item_id, r.score) for r in found} == {0: (0, 0.7), 1: (1, 1.0)} | {i: (1, 0.7) for i in range(2, 102)}


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    rng = random.Random(14)
    items = [words(rng, rng.choice((3, 4, 9, 30)), 60) for _ in range(25)] + ["w1", "w1 w2"]
    texts = [words(rng, 150, 60) for _ in range(20)]
    for item in items[:25]:
        found = item.split()
        third = [f"new{i}" if i % 3 == 2 else word for i, word in enumerate(found)]
        between = [part for i, word in enumerate(found) for part in (word, f"add{i}")]
        mixed = [word for word in found if rng.random() > 0.1 for word in ([word] if rng.random() > 0.2 else ["x", word])]
        texts += [f"{words(rng, 20, 60)} {' '.join(copy)} {words(rng, 20, 60)}" for copy in (third, between, mixed)]
    texts += ["w1 " * 500, "w1", None]

    def plain_score(text, item):
        above, best = [0] * (len(text) + 1), 0
        for word in item:
            row = [0]
            for i, other in enumerate(text):
                row.append(max(0, above[i] + (2 if word == other else -1), above[i + 1] - 1, row[i] - 1))
            above, best = row, max(best, *row)
        return best / (2 * len(item))

    scores = {(i, j): plain_score(text.split(), item.split()) for i, text in enumerate(texts) if text
              for j, item in enumerate(items[:25])}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == {pair: score for pair, score in scores.items() if score >= 0.5}


def test_copies_in_capitals_are_found_in_any_script(spark):
    # Made-up word lists, not quotations.
    items = ["été forêt élève à côté déjà très fâché où naïf hôtel même",
             "большой дом стоит возле старой реки где живут тихие люди весной",
             "μικρός δρόμος πίσω από παλιός κήπος όπου άνθρωπος μιλάει ήσυχα",
             "straße größe ısı fuß kırmızı weiß çalışkan müde schön ağaç"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [f"so {item.upper()}, then" for item in items]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(i, i, 1.0) for i in range(4)]


def repeated_lines(texts, min_words):
    """Lines of every run of enough words that an earlier place has, apart from the run."""
    lines = [(i, j, line) for i, text in enumerate(texts) if text for j, line in enumerate(text.split("\n")) if line.split()]
    seen, gone = {}, set()
    for at in range(len(lines)):
        run = []
        for i, j, line in lines[at:]:
            if i != lines[at][0]:
                break
            run.append((i, j, line))
            key = tuple(line for *_, line in run)
            if sum(len(line.split()) for line in key) >= min_words:
                if seen.setdefault(key, (i, j)) < run[0][:2]:
                    gone |= {(i, j) for i, j, _ in run}
    return gone


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(9)
    stock = [words(rng, n) for n in (3, 4, 6, 9, 12, 15)]
    texts = ["\n".join(rng.choice(stock) if rng.random() < 0.6 else words(rng, 5) for _ in range(12)) for _ in range(40)]
    repeating = "\n".join(["one line of five words"] * 11)
    texts += [None, "", texts[0], repeating, "\n".join(["so", "it goes on and on"] * 9), repeating]
    gone = repeated_lines(texts, 20)
    got = line_dedup.delete_repeated_lines(table(spark, texts, first=["x"] * len(texts)), min_words=20)
    assert got.columns == ["doc_id", "text", "first", "n_cut_lines"]
    for row in got.collect():
        text = texts[row.doc_id]
        kept = text and "\n".join(line for j, line in enumerate(text.split("\n")) if (row.doc_id, j) not in gone)
        assert row.text == kept
        if row.doc_id == 43:
            assert row.text == "\n".join(["one line of five words"] * 4)


def test_groups_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_join, "PART_DOCS", 8)
    monkeypatch.setattr(set_join, "ANCHORS", 1)
    rng = random.Random(10)
    texts = ODD[:5] + ["one", "a b c d e f g h i j"] * 2
    for size in (12, 40, 300):
        base = words(rng, size).split()
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 60))):
                copy[rng.randrange(size)] = f"n{rng.randrange(9)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r.doc_id: r.component_id for r in set_join.similar_documents(table(spark, texts), 4, 85).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == label


def test_documents_of_different_size_classes_link_across_partitions(spark):
    for percent in (80, 85):
        texts, size = [], 20
        while size < 1500:
            # The larger text of a pair is the smaller one and some more words.
            stock = [f"p{size}x{i}" for i in range(size * 100 // percent + 3)]
            texts += [" ".join(stock[:size + 3]), " ".join(stock)]
            size = size * 5 // 4
        rows = spark.sparkContext.parallelize(list(enumerate(texts)), len(texts))
        got = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, percent).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_sets_share_a_key_whatever_else_their_slices_hold():
    tokens = np.arange(1, 3000, dtype=np.uint64)
    for percent in (80, 85):
        for size in range(1, 2300, 7):
            pair = [tokens[:size], tokens[:size * 100 // percent]]
            alone = [set_join.bucket_keys([one], percent)[0] for one in pair]
            assert len(np.intersect1d(*alone)), (percent, size)


def test_linked_sets_share_a_rare_shingle_in_any_order():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        for size in [*range(1, 60), 400]:
            counts = rng.integers(2, 9, 64)
            common = rng.choice(1 << 40, size, replace=False).astype(np.uint64)
            more = rng.choice(1 << 40, size * 100 // percent - size, replace=False).astype(np.uint64)
            keys, owners = set_join.rare_keys([np.sort(common), np.unique(np.concatenate([common, more]))], percent, counts)
            assert len(np.intersect1d(keys[owners == 0], keys[owners == 1])), (percent, size)


def test_copies_of_a_frequent_text_are_linked_in_groups(spark):
    hashed = spark.range(1000).select(F.lit(0).alias("family"), F.lit(7).alias("hash"), F.col("id").alias("doc_id"))
    firsts, copies = set_join._link_copies(hashed, 20)
    links = {row.a: row.b for row in copies.collect()}
    assert [row.doc_id for row in firsts.where("doc_id = known").collect()] == [0]
    assert sorted(links) == list(range(1, 1000)) and all(links.get(b, 0) == 0 for b in links.values())
    assert max(Counter(links.values()).values()) < 200


def test_pseudonyms_keep_format_and_links(spark):
    text = "Card 4539 1488 0343 6467, 10.1.2.3 and 300.1.2.3; a.b@mail.org on 2024-02-29, +1 (743) 555-3824."
    rows = pseudonyms.replace_personal_data(table(spark, [text, "x 4539 1488 0343 6467 x", None, "", "1234567890123456"]), "k")
    first, second, *others = [row.text for row in rows.orderBy("doc_id").collect()]
    assert others == [None, "", "1234567890123456"]
    shape = r"Card (\d{4} \d{4} \d{4} \d{4}), (\d+\.\d+\.\d+\.\d+) and 300\.1\.2\.3; ([a-z]\.[a-z])@mail\.org on " \
            r"(\d{4}-\d\d-\d\d), \+1 (\(\d{3}\) \d{3}-\d{4})\."
    card, address, name, day, phone = re.fullmatch(shape, first).groups()
    assert second == f"x {card} x" and card != "4539 1488 0343 6467" and phone != "(743) 555-3824"
    assert spark.sql(f"select luhn_check('{card.replace(' ', '')}') and date'{day}' is not null").first()[0]


def test_numbers_stay_linked_however_they_are_written(spark):
    # Made-up numbers with right check digits; the last account has wrong ones.
    groups = [["4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6467"],
              ["+1 (743) 555-3824", "743-555-3824", "+1 743.555.3824", "+17435553824"],
              ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"], ["DE88 3704 0044 0532 0130 00"]]
    values = [value for group in groups for value in group]
    docs = table(spark, [f"see {value}." for value in values], personal=values, row=values)
    new = [r.text[4:-1] for r in pseudonyms.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert all(re.sub(r"\w", "0", a) == re.sub(r"\w", "0", b) for a, b in zip(values, new))
    bare = [re.sub(r"^\+1|\W", "", value) for value in new]
    assert len(set(bare[:3])) == len(set(bare[3:7])) == len(set(bare[7:9])) == 1
    assert all(a != b for a, b in zip(values[:9], new)) and new[9] == values[9]
    assert int("".join(str(int(c, 36)) for c in bare[7][4:] + bare[7][:4])) % 97 == 1


def test_addresses_and_dates_are_permuted_one_to_one(spark):
    pairs = spark.range(0, 319 * 229, 1, 4).select(
        pseudonyms.permute_pair(F.floor(F.col("id") / 229), F.col("id") % 229, (319, 229), F.lit("k")).alias("p"))
    assert pairs.distinct().count() == 319 * 229


def test_empty_tables_give_empty_results(spark, ranks):
    none, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    for result in (quality_rules.judge_quality(none), byte_bpe.digest_texts(none, ranks), packing.pack_documents(none, ranks),
                   line_dedup.delete_repeated_lines(none), set_join.similar_documents(none),
                   decontamination.find_leaks(none, items), pseudonyms.replace_personal_data(none, "k"),
                   language_id.predict_language(none, language_id.fit_language_filter(none.withColumn("lang", F.lit("a"))))):
        assert result.count() == 0


def test_texts_outside_families_are_not_shuffled(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id) as text")
    members = spark.range(0, 5000, 500).withColumnRenamed("id", "doc_id")
    moved = {row.doc_id for row in set_join._marked(docs, members).collect()}
    assert moved >= set(range(0, 5000, 500)) and len(moved) < 20


def test_a_set_sends_no_more_keys_than_a_link_needs():
    # Linked sets of 1000 shingles differ in at most 176, so 177 keys for each of the two size classes it reaches.
    keys, _ = set_join.bucket_keys([np.arange(1000, dtype=np.uint64)], 85)
    assert 0 < len(keys) <= 2 * 177
