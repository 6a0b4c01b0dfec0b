"""Corpus operators against plain Python versions and exact round trips, on small built rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm import chat, decontaminate, frames, language, line_dedup, near_duplicates, neighbours, packing, substrings, surrogates, token_file
from changeflow.llm.frames import components, work_path
from changeflow.llm.tokens import Encoder, tokenizer_path

#: Made up for the tests: syllables that build words.
SYLLABLES = "ba ke lo mi nu ra se ti vo zu".split()


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split()
    near[60] = "other"
    return {1: base, 2: base, 3: " ".join(near), 4: prose(2, 80), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "One  two",
            10: prose(3, 30) + "\n" + base[:300], 11: "a" * 400, 12: "é" * 90 + base[200:420], 13: prose(4, 20_000), 14: "1234 !!"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "x", 0) for k, v in texts.items()], "doc_id long, text string, start string, length int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_encoder_equals_the_tokenizer():
    encoder = Encoder(tokenizer_path(), 2, most_bytes=20_000)
    draw = random.Random(0)
    bits = ["a", "b", " ", "  ", "\n", "\x1c", "\x85", " ", "'s", "1", "é", "!", ".", ",", "_", "²", "<|endoftext|>", "b,"]
    some = ["".join(draw.choices(bits, k=draw.randint(0, 15))) for _ in range(4000)]
    some += ["word " * 3000, "字" * 5000 + " " + "字" * 5000] * 2
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for text, got in zip(some * 2, encoder.encode(some * 2)):
        want = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(got, "<u4").tolist() == want


def test_any_token_is_addressable():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**31], 5000).astype(np.uint32)
    held = token_file.TokenFile(token_file.pack([4, 9], np.array([0, 17, 5000]), ids))
    assert held.ids().tolist() == ids.tolist()
    assert [held[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    with pytest.raises(IndexError):
        held[5000]


def test_token_files_hold_all_documents_in_order(spark, docs, no_docs, texts):
    files = token_file.write_token_files(docs, work_path(spark, "test"), tokenizer_path(), file_tokens=1000)
    assert files.count() > 1
    got, start, encoder = rows(token_file.read_token_files(files)), 0, Encoder(tokenizer_path(), 2)
    for doc_id, text in sorted(texts.items()):
        code = encoder.encode([text])[0]
        assert tuple(got[doc_id])[1:] == (start, len(code) // 4, zlib.crc32(code))
        start += len(code) // 4
    assert token_file.read_token_files(token_file.write_token_files(no_docs, work_path(spark, "test"), tokenizer_path())).count() == 0


def test_plan_uses_every_piece_once():
    draw = random.Random(2)
    for _ in range(100):
        capacity = draw.choice([10, 64, 1024])
        counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 300)))
        used = Counter()
        for items, times in packing.plan_sets(dict(counts), capacity):
            assert sum(items) <= capacity
            for size in items:
                used[size] += times
        assert used == counts
    assert sum(n for _, n in packing.plan_sets({600: 5, 424: 5, 1000: 1}, 1024)) == 6


def test_packed_sequences_have_no_gaps(docs, no_docs):
    got = packing.pack_documents(docs, tokenizer_path()).collect()
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    long = sorted((r.piece, r.start, r.length) for r in got if r.doc_id == 13)
    assert all(length == 1024 for _, _, length in long[1:]) and all(a[1] + a[2] == b[1] for a, b in zip(long, long[1:]))
    assert packing.pack_documents(no_docs, tokenizer_path()).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(spark, texts, no_docs):
    some = dict(texts)
    base = prose(5, 100).split()
    draw = random.Random(3)
    for k in range(100, 160):  # a group of near copies, some linked only through others
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(100)] = "edit"
        some[k] = " ".join(copy)
    sets = {k: shingles(t, 4) for k, t in some.items()}
    group = {k: k for k in some}
    for _ in range(5):
        for a in some:
            for b in some:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame(list(some.items()), "doc_id long, text string")
    got = rows(near_duplicates.near_duplicate_groups(df, 4))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {k: (len(sets[k]), group[k], group[k] == k) for k in some}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("block", [300_000, 4_000])  # with 4,000 shingles a group takes several tasks each way
def test_groups_just_below_the_threshold_make_few_pairs(spark, monkeypatch, block):
    base, draw, written = prose(7, 400).split(), random.Random(5), []
    some = {}
    for k in range(60):  # any two of these share about three quarters of their shingles
        copy = list(base)
        for place in draw.sample(range(0, 400, 5), 7):
            copy[place] = f"edit{k}"
        some[k] = " ".join(copy)
    some |= {100 + k: some[k] + " end" for k in range(0, 60, 7)}

    def saved(df, name):
        df = frames.saved(df, name)
        if df.columns[:2] == ["a", "b"]:
            written.append(df)
        return df

    monkeypatch.setattr(near_duplicates, "saved", saved)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block, raising=False)
    sets = {k: shingles(t, 4) for k, t in some.items()}
    links = [(a, b) for a in some for b in some if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(some.items()), "doc_id long, text string"), 4)
    expected = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {(r.doc_id, r.component_id) for r in got.collect()} == expected | {(k, k) for k in some if k not in dict(expected)}
    assert sum(df.count() for df in written) < 10 * len(some)


def test_sketches_merge_and_estimate():
    values = np.random.default_rng(4).integers(0, 2**63, 3000, np.uint64)
    a, b = values[:2000], values[400:2400]
    left, right, both = near_duplicates.sketches([a, b, np.union1d(a, b)])
    assert (np.maximum(left, right) == both).all()
    size = np.array([2000.0])
    assert abs(near_duplicates.joint_similarity(left[None], right[None], size, size)[0] - 1600 / 2400) < 0.12


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def test_repeated_strings_equal_brute_force(docs, no_docs, texts):
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        covered, own = bytearray(len(data)), set()
        for i in range(len(data) - 49):
            own.add(data[i : i + 50])
            if data[i : i + 50] in seen:
                covered[i : i + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want[doc_id] = (kept, len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))))
    assert {k: tuple(r)[1:] for k, r in rows(substrings.cut_repeats(docs)).items()} == want
    assert substrings.cut_repeats(no_docs).count() == 0


def test_long_copies_are_not_sorted_string_by_string(spark, monkeypatch):
    text, written = prose(6, 2000), []

    def saved(df, name):
        df = frames.saved(df, name)
        written.extend(df.select(F.length(c).alias("n")) for c, kind in df.dtypes if kind == "binary")
        return df

    monkeypatch.setattr(substrings, "saved", saved)
    copies = spark.createDataFrame([(k, f"{prose(10 + k, 20)} {text} {prose(50 + k, 20)}") for k in range(20)], "doc_id long, text string")
    kept = {r.doc_id: len(r.kept) for r in substrings.cut_repeats(copies).collect()}
    assert kept[0] > len(text) and max(kept[k] for k in range(1, 20)) < 500
    assert sum(df.agg(F.sum("n")).first()[0] or 0 for df in written) < 5 * len(text)


def test_columns_of_any_name_stay(spark):
    block = "one two three four five six seven eight nine"
    df = spark.createDataFrame([(1, block, "x", 1, "p"), (2, f"new\n{block}", "y", 2, "q")], "doc_id long, text string, _id string, _cut int, `a.b` string")
    got = {r.doc_id: (r.text, r["_id"], r["_cut"], r["a.b"]) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == {1: (block, "x", 1, "p"), 2: ("new", "y", 2, "q")}


def test_later_document_loses_the_common_block(spark, no_docs):
    block = "this passage of eight words stands in both\nand goes on"
    df = spark.createDataFrame([(1, f"first\n{block}\nend"), (2, f"second\n{block}\nlast"), (3, "end"), (4, None), (5, block)], "doc_id long, text string")
    got = {k: r.text for k, r in rows(line_dedup.drop_repeated_lines(df)).items()}
    assert got == {1: f"first\n{block}\nend", 2: "second\nlast", 3: "end", 4: None, 5: ""}
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_repeated_and_moved_passages_are_deleted(spark):
    long, half, rest = "one line of eight words that stands alone", "four words of it", "and the other four"
    held = {1: f"{long}\nmiddle\n{long}", 2: f"start\n{long}\nend", 3: f"{long}\nnew\n{long}\nlast", 4: half, 5: rest,
            6: f"{half}\n\n{rest}\nsix", 7: f"seven\n{half}\n\n{rest}", 8: f"{rest}\n{half}", 9: f"{half}\n\n{rest}\n{long}\nnine"}
    df = spark.createDataFrame(list(held.items()), "doc_id long, text string")
    got = {k: r.text for k, r in rows(line_dedup.drop_repeated_lines(df)).items()}
    assert got == held | {2: "start\nend", 3: "new\nlast", 7: "seven", 9: "nine"}


def test_deleted_lines_equal_brute_force():
    draw = random.Random(7)
    for _ in range(300):
        size = [draw.randint(0, 5) for _ in range(5)]
        old, new = ([draw.randrange(5) for _ in range(draw.randint(0, 12))] for _ in range(2))
        runs = {tuple(old[a:b]) for a in range(len(old)) for b in range(a + 1, len(old) + 1)}
        want = {j for a in range(len(new)) for b in range(a + 1, len(new) + 1)
                if tuple(new[a:b]) in runs and sum(size[x] for x in new[a:b]) >= 8 for j in range(a, b) if size[new[j]]}
        got = line_dedup.repeated_lines(old, new, [size[x] for x in new], 8)
        assert {j for j in got if size[new[j]]} == want


def test_patience_keeps_order():
    assert line_dedup.patience_matches([1, 2, 3, 9, 4], [7, 3, 2, 9, 4]) in ([(1, 2), (3, 3), (4, 4)], [(2, 1), (3, 3), (4, 4)])


def test_questions_are_found_with_other_numbers(spark, docs, no_docs):
    question = "A train leaves the old station at 9 and travels 120 km with Peter on board before it stops at noon for lunch"
    changed = question.replace("9", "7").replace("120", "345").replace("Peter", "Maria")
    mixed = spark.createDataFrame([(1, f"Some words before. {question} and after"), (2, f"Again: {changed}."), (3, question.upper()), (4, prose(8, 50)), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    got = {r.doc_id: r.changed for r in decontaminate.contaminated(mixed, items).collect()}
    assert got[1] is False and got[2] is True and 4 not in got and 5 not in got
    assert decontaminate.contaminated(no_docs, items).count() == 0
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0


def test_questions_are_found_after_similar_text(spark):
    question = "Tom has 5 apples and gives 2 of them to Ann"
    before = "Mary has 7 apples and gives them away. Then Paul has 8 apples and gives 3 of them to nobody"
    changed = question.replace("Tom", "Eve").replace("5", "9")
    mixed = "Tom has 5 apples and gives 4 of them to Eve"
    df = spark.createDataFrame([(1, f"So {before}. So {question}"), (2, f"So {before}. So {changed}. So {before}"), (3, f"So {question}"),
                                (4, f"So {mixed}. So {question}. So {mixed}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r.doc_id: r.changed for r in decontaminate.contaminated(df, items).collect()} == {1: False, 2: True, 3: False, 4: False}


def test_short_questions_are_found_word_for_word(spark):
    df = spark.createDataFrame([(1, "Please say: How much is 17? And who wrote it, then?"), (2, "How much is 18, and who paid it?"), (3, "Paris"),
                                (4, "He saw Paris again."), (5, "How much is 18"), (6, None), (7, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "How much is 17"), (2, "Who wrote it"), (3, "Paris"), (4, None), (5, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.contaminated(df, items).collect()}
    assert got == {(1, 1): False, (1, 2): False, (3, 3): False, (5, 1): True}


def test_held_out_languages(spark):
    found = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(docs, no_docs):
    model = language.PieceModel(language.vocabulary(), ["a", "b"])
    got = rows(language.identify(docs, model))
    assert [got[k].lang_pred for k in (5, 6, 7, 14)] == ["und"] * 4 and got[8].lang_pred in "ab"
    assert got[1].start == "x" and language.identify(no_docs, model).count() == 0


def test_forward_pass_sums_all_segmentations():
    model = language.PieceModel({"a": 1, "b": 2, "ab": 3}, ["x"])
    model.chance = np.array([[0.0], [0.5], [0.2], [0.3], [0.0]])
    model.remember({"abab"})
    assert np.isclose(np.exp(model.score(["abab"])[0]), (0.5 * 0.2 + 0.3) ** 2)


def test_chat_round_trip(spark):
    tricky = r"<|end|> <\|text|> \### </turn> <"  # made up to look like control strings
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "ok"), (2, 0, "user", "hi"), (None, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = rows(chat.conversation_digests(df), "conv_id")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1))
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, len(tricky) + 2, digest(tricky + "ok"))
    assert got[2].loss_chars == 0 and got[None].n_turns == 1
    full = chat.full_examples(chat.reply_examples(df)).where("conv_id = 1").orderBy("position").collect()
    assert len(full) == 2 and full[1].context.startswith(full[0].context + full[0].reply)
    assert got[1].formatted_chars == sum(len(r.context + r.reply) for r in full)


def test_turns_after_the_last_reply_are_kept(spark):
    # Made-up turns.
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (2, 0, "user", "d")], "conv_id long, turn long, role string, text string")
    full = {(r.conv_id, r.position): (r.context.count(chat.TURN), r.reply is None) for r in chat.full_examples(chat.reply_examples(df)).collect()}
    assert full == {(1, 1): (1, False), (1, 2): (3, True), (2, 0): (1, True)}


def test_surrogates_keep_kind_and_identity(spark, no_docs):
    # Made-up personal data.
    text = "Mail ann.lee@mail.example.com or +1 (212) 555-0147; card 4111111111111111, 10.20.30.40. Mrs. Anna Weber agreed."
    df = spark.createDataFrame([(1, text), (2, "again ANN.LEE@mail.example.com"), (3, None), (4, "no data 12 here")], "doc_id long, text string")
    got = rows(surrogates.pseudonymise(df, b"key"))
    for secret in ("ann.lee", "555-0147", "4111111111111111", "10.20.30.40", "Weber"):
        assert secret not in got[1].text
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}; card \d{16}, [\d.]+\. Mrs\. [A-Z]\w+ [A-Z]\w+ agreed\.$", got[1].text)
    assert re.search(r"\S+@\S+", got[1].text)[0] == re.search(r"\S+@\S+", got[2].text)[0].lower()
    assert got[3].text is None and got[4].text == "no data 12 here" and got[1]._entities == 5
    assert surrogates.pseudonymise(no_docs, b"key").count() == 0


def test_names_of_any_script_get_distinct_surrogates(spark):
    # Made-up names.
    names = "田中 김철수 Łęcki Иванов Петров Сидоров Смирнов Кузнецов Попов Васильев Соколов Михайлов Ли Эя".split()
    df = spark.createDataFrame([(i, f"Mr. {name} agreed.") for i, name in enumerate(names)], "doc_id long, text string")
    got = [re.fullmatch(r"Mr\. (\w+) agreed\.", r.text)[1] for r in surrogates.pseudonymise(df, b"key").collect()]
    assert len({*got, *names}) == 2 * len(names)


def test_surrogates_never_run_out():
    for kind, plain in (("family", "ли"), ("woman", "anna"), ("email", "a@b.org"), ("phone", "+123456")):
        made = [surrogates.surrogate(b"key", kind, plain, turn, plain) for turn in (0, 10, 20)]
        assert len(made[0]) < len(made[1]) < len(made[2])


def test_all_forms_of_a_name_agree(spark):
    # Made-up names.
    df = spark.createDataFrame([(1, "Mrs. Anna Weber agreed. Weber then left, and WEBER's mail to weber@mail.example.com too. Anna wrote."),
                                (2, "Mr. Weber met Mr. Paul Weber."), (3, "Mr. 田中 agreed; 昨日田中は left."), (4, "Weber grills"), (5, "Mr. éluard left")], "doc_id long, text string")
    got = rows(surrogates.pseudonymise(df, b"key"))
    given, family, again, loud, last = re.fullmatch(r"Mrs\. (\w+) (\w+) agreed\. (\w+) then left, and (\w+)'s mail to \S+ too\. (\w+) wrote\.", got[1].text).groups()
    assert family == again == loud.capitalize() != "Weber" and given == last != "Anna" and loud.isupper()
    assert re.fullmatch(rf"Mr\. {family} met Mr\. (?!Paul)\w+ {family}\.", got[2].text)
    assert "田中" not in got[3].text and got[4].text == "Weber grills" and "éluard" not in got[5].text
    assert [got[k]._entities for k in (1, 2, 3, 4)] == [5, 2, 2, 0]


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(1500, 24))
    points[700:900] = points[0]
    data = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 100))
    exact, hits = points.astype(np.float32).astype(float), 0
    for q, found in got.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want = np.lexsort((np.arange(1500), far))[:10]
        hits += len({v for _, v, _ in found} & set(want.tolist()))
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(got)
    assert [v for _, v, _ in sorted(got[0])] == list(range(700, 710))
    assert neighbours.nearest(df.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [2, 9, 20, 30, 60])
def test_few_vectors_still_have_all_neighbours(spark, n):
    points = np.random.default_rng(n).normal(size=(n, 8)).round(3)
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 4 == 0).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: min(10, n - 1) for i in range(0, n, 4)}
