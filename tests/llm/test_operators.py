"""Operators for training data on small made-up rows, odd ones included, against plain computations."""

from __future__ import annotations

import bisect
import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldlens.llm import (decontamination, groups, hidden_markov, language, near_duplicates, packing, pages, repeats,
                           secret_scan, sharding, vectors, words)
from fieldlens.llm.queries import tokenizer_path
from fieldlens.llm.tokens import token_bytes

DOCS = "doc_id long, text string, shard string"
ODD = [(900, None, "a"), (901, "", None), (902, " \n\t ", "b"), (903, "é", "c"), (904, "x" * 300_000, "d")]


def sentence(seed: int, words: int = 80, of: int = 5000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(of)}" for _ in range(words))


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_benchmark_windows_are_found_and_cut(spark):
    item = "One, two three FOUR five six seven eight nine ten eleven"
    docs = frame(spark, [(1, f"Start here. {item.lower()}! The end", "s"), (2, "nothing of it", "s"), (3, "a Tiny-Item b", "s"), *ODD])
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (None, "nothing of it"), (1, item)], "item_id long, text string")
    for size in (10_000, 20):  # one set of windows, and several
        found = by_id(decontamination.find_overlaps(docs, benchmark, set_bytes=size))
        assert {k: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for k, r in found.items() if r.overlap.n_hit} == {
            1: (15, 11, ["1"]), 2: (3, 3, []), 3: (4, 2, ["2"])}
        assert found[1].overlap.clean == "Start here. ! The end" and found[900].overlap.n_words == 0
        assert found[904].overlap.n_words == 1 and found[904].shard == "d"
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_near_duplicates_link_at_the_bar(spark):
    base = sentence(1).split()
    rows = [(1, " ".join(base), ""), (2, " ".join(base).upper(), ""), (3, " ".join(base[:-7]), ""), (4, sentence(2), ""),
            (5, "two words", ""), (6, "two words", ""), (7, " ".join(base[:40]), ""), *ODD]
    found = by_id(near_duplicates.near_duplicates(frame(spark, rows)))
    assert {k: r.component_id for k, r in found.items() if r.component_id != k} == {2: 1, 3: 1, 6: 5}
    assert found[1].n_shingles == 76 and found[900].n_shingles == found[902].n_shingles == 0 and found[901].kept
    assert near_duplicates.near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array(["words made up for this test " * 40] * 12_000)
    tracemalloc.start()
    for part in words.slices(texts, near_duplicates._VALUES):
        near_duplicates.shingle_hashes(part, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_comparing_a_large_block_takes_little_memory():
    sets = [np.arange(i, i + 2000, dtype=np.uint64) for i in range(0, 500_000, 1000)]
    registers = np.tile(np.arange(near_duplicates.REGISTERS, dtype=np.uint16), (len(sets), 1)) + np.arange(len(sets), dtype=np.uint16)[:, None]
    tracemalloc.start()
    label = near_duplicates.linked_within(sets, registers, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert label.tolist() == list(range(len(sets))) and peak < 4 * sum(s.nbytes for s in sets)


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    rows = [(1, sentence(1), "a"), (1, sentence(1), "a"), (1, sentence(2), "a"), (None, sentence(3), "b"), (None, sentence(3), "b"),
            (None, sentence(4), "c"), (5, sentence(4), "d"), (3, sentence(4), "e"), (7, sentence(5), "f")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "shard"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[i] for i in (0, 2, 3, 7, 8)}, key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r.node: r.component for r in groups.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, **{100 + i: 100 for i in range(50)}}


def test_shards_follow_weights_and_move_rows_only_into_a_new_one(spark):
    tree = {"r1": {"a": {0: 1.0, 1: 3.0}}, "r2": {"b": {2: 2.0}, "c": {3: 2.0, 4: 0.0}}}
    rows = sharding.place_rows(spark.range(20_000).withColumnRenamed("id", "doc_id"), "doc_id", tree,
                               sharding.with_region(tree, 5, 2.0)).toPandas()
    shares = rows["shard"].value_counts(normalize=True)
    assert all(abs(shares.get(n, 0) - w / 8) < 0.02 for n, w in enumerate((1, 3, 2, 2, 0)))
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {5} and abs(len(moved) / len(rows) - 0.2) < 0.02
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_page_text(spark):
    page = ("<head><title>T</title></head><nav>Menu</nav><article><h1>A &amp; B</h1><div class='ad'>buy</div><p>one\n two<b>s</b></p>"
            "<p>three<section id=comments><p>me too</section></article><footer>(c)</footer>")
    rows = [(1, "http://h/1", page), (2, None, None), (3, "x", ""), (4, "http://h/4", "a < b <i>c</i><script>'</p>'</script>")]
    rows += [(10 + i, "http://site/", f"<div>Welcome</div><div><p>{sentence(i, 5)}</p></div>") for i in range(12)]
    found = by_id(pages.extract_text(frame(spark, rows, "page_id long, url string, html string")), "page_id")
    assert [found[i].text for i in (1, 2, 3, 4)] == ["A & B one twos three", "", "", "a < b c"]
    assert all(found[10 + i].text == sentence(i, 5) for i in range(12))
    two = [(i, "http://pair/", f"<div class=top>Start Shop</div><div>{sentence(i, 5)}<span class=ad>buy {i}</span></div>") for i in (1, 2, 2)]
    rows = pages.extract_text(frame(spark, two, "site_host long, url string, html string")).collect()
    assert sorted((r.site_host, r.text) for r in rows) == sorted((i, sentence(i, 5)) for i in (1, 2, 2))


def test_repeated_windows_are_removed_everywhere(spark):
    draw = random.Random(5)
    shared = [sentence(50 + i, 30, 50) for i in range(3)]
    rows = [(i, " ".join([sentence(i, draw.randrange(20), 9000), *draw.sample(shared, draw.randrange(3)), sentence(99 - i, 6, 9000)]), "")
            for i in range(25)] + [(50, "a b " * 40, ""), (51, shared[0], ""), *ODD]
    found, starts = by_id(repeats.remove_repeats(frame(spark, rows), window=12)), {}
    words = {k: (text or "").encode().split() for k, text, _ in rows}
    for k, w in words.items():
        for i in range(len(w) - 11):
            starts.setdefault(tuple(w[i:i + 12]), []).append((k, i))
    cut = {(k, i + j) for at in starts.values() if len(at) > 1 for k, i in at for j in range(12)}
    for k, w in words.items():
        kept = b" ".join(x for i, x in enumerate(w) if (k, i) not in cut).decode()
        assert (found[k].repeats.n_words, found[k].repeats.kept) == (len(w), kept)


@pytest.mark.parametrize("counts", [{}, {1024: 5}, {600: 50, 424: 20, 3: 900}, {n: n % 7 for n in range(1, 1025)}])
def test_packing_plan_holds_every_piece_once(counts):
    runs, packed = packing.plan_sequences(counts), {}
    for times, lengths in runs:
        assert sum(lengths) <= 1024
        for n in lengths:
            packed[n] = packed.get(n, 0) + times
    assert packed == {n: c for n, c in counts.items() if c}
    least = max(-(-sum(n * c for n, c in counts.items()) // 1024), sum(c for n, c in counts.items() if n > 512))
    assert sum(times for times, _ in runs) <= 1.02 * least + 1


def test_packing_takes_no_more_sequences_than_best_fit():
    for seed in range(5):
        lengths = [min(1024, int(random.Random(seed * 999 + i).lognormvariate(5.5, 1.2)) + 1) for i in range(1500)]
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            at = bisect.bisect_left(rooms, n)
            bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 1024) - n)
        assert sum(times for times, _ in packing.plan_sequences(Counter(lengths))) <= len(rooms)


def test_tokens_added_to_the_vocabulary_keep_their_ids():
    end, path = "<|endoftext|>", tokenizer_path()
    whole = Tokenizer.from_file(path)
    for text in (f"a {end} b", end, f"x{end}{end}  y", f"é {end}\n\n語", "a <|endoftext b", "it's  plain\n"):
        ids = np.frombuffer(token_bytes(text, path), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids and (50256 in ids) == (end in text)


def test_packed_documents_have_no_gaps(spark):
    rows = [(i, sentence(i, 40 * i), "") for i in range(20)] + ODD
    packed = packing.pack_documents(frame(spark, rows), tokenizer_path()).toPandas()
    assert set(packed["doc_id"]) == {r[0] for r in rows}
    for keys, start in ((["sequence_id"], "offset"), (["doc_id"], "start")):
        for _, group in packed.sort_values(start).groupby(keys):
            assert group[start].tolist() == [0, *group["length"].cumsum()[:-1]]
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    random_, states, size = np.random.default_rng(1), 3, 4
    share = lambda *shape: random_.dirichlet(np.ones(shape[-1]), shape[:-1])
    model, drawn = hidden_markov.Model(share(states), share(states, states), np.ones(states), 7, size), share(states, size).T
    texts = [[0, 3, 1, 1], [2], [1, 0]]
    symbols, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    scores = hidden_markov.forward_scores(model, drawn, symbols, lengths)
    first, moves, uses = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
    for text, score in zip(texts, scores):
        paths = {path: model.first[path[0]] * drawn[text[0], path[0]] * np.prod(
            [model.moves[a, b] * drawn[w, b] for a, b, w in zip(path, path[1:], text[1:])])
            for path in itertools.product(range(states), repeat=len(text))}
        total = sum(paths.values())
        assert 10 ** score == pytest.approx(total)
        for path, chance in paths.items():
            first[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance / total
            for w, a in zip(text, path):
                uses[w, a] += chance / total
    found = hidden_markov.expected_counts(model, drawn, symbols, lengths)
    assert found[0].sum() == pytest.approx(3) and found[1].sum() == pytest.approx(4) and found[2].sum() == pytest.approx(7)
    for counts, expected in zip(found, (first, moves, uses)):
        assert counts == pytest.approx(expected)


def test_moves_are_counted_over_the_whole_of_a_long_text():
    states, lengths = hidden_markov.STATES, np.array([200, 70])
    model = hidden_markov.Model(np.full(states, 1 / states), np.full((states, states), 1 / states), np.ones(states), 270, 5)
    first, moves, uses, _ = hidden_markov.expected_counts(model, np.full((5, states), 0.2), np.arange(270) % 5, lengths)
    assert (first.sum(), moves.sum(), uses.sum()) == pytest.approx((2, 199 + 69, 270))


def test_long_texts_are_read_in_stretches_with_the_same_result():
    random_, states, size = np.random.default_rng(2), 3, 6
    model = hidden_markov.Model(random_.dirichlet(np.ones(states)), random_.dirichlet(np.ones(states), states), np.ones(states), 7, size)
    drawn, lengths = random_.dirichlet(np.ones(size), states).T, np.array([3 * hidden_markov.STRETCH + 5, 4, 2 * hidden_markov.STRETCH])
    symbols = random_.integers(0, size, lengths.sum())
    assert len(hidden_markov._Forward(model, drawn, symbols, lengths).places) == hidden_markov.STRETCH
    first, moves, uses, total = hidden_markov.expected_counts(model, drawn, symbols, lengths)
    expected, scores = [np.zeros(states), np.zeros((states, states)), np.zeros((size, states))], []
    for text in np.split(symbols, np.cumsum(lengths)[:-1]):
        ahead, scales = [model.first * drawn[text[0]]], []
        for i, word in enumerate(text):
            if i:
                ahead.append(ahead[-1] @ model.moves * drawn[word])
            scales.append(ahead[-1].sum())
            ahead[-1] = ahead[-1] / scales[-1]
        scores.append(np.log10(scales).sum())
        back = np.ones(states)
        for i in range(len(text) - 1, -1, -1):
            expected[2][text[i]] += ahead[i] * back
            if i:
                onward = drawn[text[i]] * back / scales[i]
                expected[1] += ahead[i - 1][:, None] * model.moves * onward
                back = model.moves @ onward
        expected[0] += ahead[0] * back
    assert hidden_markov.forward_scores(model, drawn, symbols, lengths) == pytest.approx(scores) and total == pytest.approx(sum(scores))
    for found, right in zip((first, moves, uses), expected):
        assert found == pytest.approx(right)


def test_language_model_does_not_depend_on_which_texts_are_stored_first(spark):
    rows = [(i, " ".join(f"{'ab'[i >= 320]}{random.Random(i * 99 + j).randrange(30)}" for j in range(20)), "") for i in range(400)]
    first, second = (hidden_markov.score_texts(spark.createDataFrame(r, DOCS).coalesce(1), "doc_id % 5 != 1").toPandas()
                     .set_index("doc_id")["score"].sort_index() for r in (rows, rows[::-1]))
    assert first.to_numpy() == pytest.approx(second.to_numpy(), rel=1e-5)


def test_every_word_has_its_own_probability_in_each_state(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(300 * i, 300 * i + 600)), "") for i in range(80)]
    docs = frame(spark, rows).selectExpr("doc_id AS node", "text", "true AS training")
    blocks = docs.mapInArrow(hidden_markov._blocks, hidden_markov.block_schema("bigint")).checkpoint()
    model, table = hidden_markov.train(blocks, hidden_markov.word_counts(blocks))
    found = table.toPandas()
    assert len(found) == found["word"].nunique() == model.types == 300 * 81 + 1
    words = model.words(found["times"].to_numpy(), found[[f"s{i}" for i in range(hidden_markov.STATES)]].to_numpy())
    assert words.sum(axis=0) + 0.5 / model.mass == pytest.approx(1)
    assert (words.max(axis=1) > 1.5 * words.min(axis=1)).mean() > 0.9


def test_language_model_beats_single_words_on_held_out_texts(spark):
    rows = [(i, " ".join(f"{'ab'[i % 2]}{random.Random(i * 99 + j).randrange(40)}" for j in range(60)), "") for i in range(120)] + ODD
    found = hidden_markov.score_texts(frame(spark, rows), "doc_id % 5 != 1").toPandas().set_index("doc_id")
    held = found.loc[[i for i in range(120) if i % 5 == 1]]
    assert len(found) == len(rows) and (held["score"] > held["base_score"]).all() and found.loc[900, "n_tokens"] == 1


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (3 * base[i % 4] + 0.3 * draw.standard_normal(16)).tolist(), i % 2) for i in range(40)]
    rows += [(200, base[0].tolist(), 0), (201, base[0].tolist(), None), (202, None, 0), (203, [0.0] * 16, 0),
             (204, [None] * 16, 0), (205, [float("nan")] * 16, 0)]
    found = by_id(vectors.near_vectors(frame(spark, rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    good = [(k, np.array(v) / np.linalg.norm(v), n) for k, v, n in rows if n is not None and k < 202]
    links = {k: sum(m == n and j != k and v @ w >= 0.93 for j, w, m in good) for k, v, n in good}
    assert {k: r.n_links for k, r in found.items()} == {k: links.get(k, 0) for k, _, _ in rows}
    assert found[200].component_id == 0 and found[201].kept


def test_language_by_compression(spark):
    speak = lambda seed, parts: " ".join("".join(random.Random(seed * 999 + i).choices(parts, k=3)) for i in range(60))
    tongues = {"xx": ["tha", "ing", "ou", "er"], "yy": ["ção", "mi", "lho", "ar"]}
    labelled = frame(spark, [(i, speak(i, parts), name) for n, (name, parts) in enumerate(tongues.items()) for i in range(n, 60, 2)]
                     + [(70, "no label", None), (71, None, "xx")], "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(labelled)
    rows = [(i, speak(500 + i, tongues["xy"[i % 2] * 2]), "") for i in range(20)] + [(800, "12 34! ½", ""), *ODD]
    found = by_id(frame(spark, rows).select("doc_id", language.identify(F.col("text"), learned).alias("l")))
    assert all(found[i].l.lang == "xy"[i % 2] * 2 and not found[i].l.rejected and 0 < found[i].l.score <= 1 for i in range(20))
    assert all(found[i].l.lang == "und" and found[i].l.rejected for i in (800, 900, 901, 902))


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    speak = lambda seed, parts: " ".join("".join(random.Random(seed * 999 + i).choices(parts, k=3)) for i in range(30 + seed % 2 * 30))
    tongues = {"xx": ["tha", "ing", "ou", "er"], "yy": ["ção", "mi", "lho", "ar"], "zz": ["sku", "vje", "dob", "ny"]}
    texts = [(100 * n + i, speak(100 * n + i, parts), name) for n, (name, parts) in enumerate(tongues.items()) for i in range(40)]
    labelled = frame(spark, texts, "doc_id long, text string, lang string")
    for left_out in tongues:
        learned = language.learn_dictionaries(labelled.where((F.col("lang") != left_out) & (F.col("doc_id") % 100 < 20)))
        found = labelled.where("doc_id % 100 >= 20").select("lang", language.identify(F.col("text"), learned)["rejected"].alias("r")).collect()
        assert all(row.r == (row.lang == left_out) for row in found)


def test_secrets(spark):
    # credentials made up for the test
    hexadecimal, key = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    random_string = secret_scan.random_strings(2)[1]
    rows = [(1, f"é password: 'hunter22' {hexadecimal}", ""), (2, f"{key} token=ab TOKEN = abcdef", ""), (3, f"see {random_string} there", ""),
            (4, "ordinary words and_a_long_identifier_name2 only", ""), *ODD]
    parts = ["get", "user", "name", "the", "ing", "count", "_id", "-of", "page", "12"]
    rows += [(10 + i, " ".join("".join(random.Random(i * 99 + j).choices(parts, k=3)) for j in range(60)), "") for i in range(60)]
    docs = frame(spark, rows)
    found = by_id(docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.learn_models(docs)).alias("s")))
    assert found[1].s.spans == "assign:2:21,hex:23:55" and found[1].s.redacted == "é [secret]' [secret]"
    assert found[2].s.spans == "access:0:20,assign:30:44" and re.fullmatch(r"markov:4:\d+", found[3].s.spans)
    assert found[3].s.base == found[4].s.spans == found[900].s.spans == "" and found[900].s.redacted is None
    assert not any(found[10 + i].s.spans for i in range(60))
