"""The corpus operators on small built tables, against plain Python versions of what they find.

All texts, addresses, numbers and keys below are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import (components, decontamination, exact_dedup, licenses, line_dedup, main_text, mixing,
                           near_dedup, personal_data, phrase_index, quality, token_codes)

COLUMNS = "doc_id long, text string, source string, size string, doc string, component string"
VOCABULARY = [a + b for a in "ka lo mi nu re so ti".split() for b in "ba de fi go hu la".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts, sources=None):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [(i, t, (sources or {}).get(i, "web"), "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one  two"), (5, "one  two"), (None, "one two"), (6, "é" * 50000)]
OPERATORS = {
    "mixing": mixing.plan_mix, "exact": exact_dedup.exact_duplicates, "licences": licenses.license_report,
    "lines": line_dedup.remove_repeated_runs, "personal": personal_data.personal_data_report,
    "near": near_dedup.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = documents(spark, ODD)
    assert OPERATORS[name](docs).count() == len(ODD)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    texts = [(i, prose(i, 5 + i % 40)) for i in range(900)]
    sources = {i: "a" if i < 300 else "b" if i < 310 else None if i < 600 else "c" for i in range(900)}
    plan = mixing.plan_mix(documents(spark, texts, sources)).collect()
    again = mixing.plan_mix(documents(spark, texts, sources)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    groups = {}
    for row in plan:
        assert row["size"] == len(dict(texts)[row.doc_id].split()) and row.taken <= 3 * row["size"]
        assert row.taken == row["size"] * len(row.positions) and all(0 <= p <= 1 for p in row.positions)
        groups.setdefault(sources[row.doc_id], []).append(row)
    total = sum(row["size"] for row in plan)
    assert abs(sum(rows[0].target for rows in groups.values()) - total) < 1e-6 * total
    for rows in groups.values():
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert rows[0].target <= 3 * rows[0].source_size + 1e-6
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 45
    assert groups["b"][0].target == 3 * groups["b"][0].source_size


def test_schedule_inverts_its_integral(spark):
    shares = spark.range(0, 101).select((F.col("id") / 100).alias("share"))
    for schedule in mixing.SCHEDULES:
        times = [r[0] for r in shares.select(mixing.time_at_share(F.col("share"), schedule)).collect()]
        grid = np.linspace(0, 1, 20001)
        demand = np.interp(grid, *zip(*schedule))
        met = np.concatenate(([0], np.cumsum((demand[1:] + demand[:-1]) / 2)))
        assert np.allclose(np.interp(times, grid, met / met[-1]), np.arange(101) / 100, atol=1e-4)


def test_exact_duplicates(spark):
    texts = [(i, ["a b", "a\n\tb", "a  c", None, "", "A b"][i % 6]) for i in range(200)]
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    assert got == want


def test_license_templates(spark):
    words = lambda text: licenses.letter_words(text.encode())
    automaton = licenses.Automaton("a <<beginOptional>>b<<endOptional>> c <<var;words=1-2>> d")
    assert [automaton.match(words(t), 0) for t in ("a b c x d", "a c x y d", "a c d", "a c x y z d", "b c x d")] == [5, 5, None, None, None]
    rows = licenses.license_report(documents(spark, [
        (1, "Licensed under the Apache License, Version 2.0."), (2, "See the MIT\nlicense! MIT License"), (3, "mit licenses")])).collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels, r.score) for r in sorted(rows)] == [
        (1, 3, 3, "apache,apache-2.0-notice", 1.0), (2, 2, 4, "mit", 0.5), (0, None, None, "", 0.0)]


def test_token_codes_round_trip():
    for ids in (np.arange(0), np.array([0]), np.random.default_rng(1).integers(0, 1 << 24, 5000) >> np.arange(5000) % 24):
        levels = token_codes.encode_ids(ids)
        assert (token_codes.decode_ids(levels) == ids).all()
        assert [token_codes.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_token_table_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(9, "It's A, test.\nÉté 12"), (3, None), (5, "a<|endoftext|>b \x1c ΑΣ é"), (4, prose(1, 3000))]
    got, start = {r.doc_id: r for r in token_codes.tokenized(documents(spark, texts), path).collect()}, 0
    for i, text in sorted(texts):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_on_any_text(name, monkeypatch):
    monkeypatch.setattr(token_codes, "MEMO_WORDS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = token_codes.WordEncoder(Path(path).read_text())
    parts = [*"aZé's,.<|> \n\t\u0301\u0338\u0130\u03a3\u00df\u2260\u066312\x1c\u00a0\u212b\u00aa=-", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll"]
    random.seed(1)
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 14)))
        assert encode(text) == np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_main_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two<p>Three&nbsp; four</article>
      <div id="comments"><p>Nice text, thank you very much for this.</p></div><footer>c</footer>"""
    assert main_text.main_text(page) == "A & B\nOne two\nThree four"
    assert main_text.main_text(None) == main_text.main_text("<p") == ""


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar"><p>{}</p></div>', '<article class="post comments-open"><p>{}</p></article>',
    '<div class="sidebar"><article><p>{}</p></article></div>', '<div id="header"><main><p>{}</p></main></div>'])
def test_names_of_wrappers_leave_the_text(page):
    text = prose(60, 80)
    rest = '<div class="site-footer">About us</div><div class="related-posts"><p>Read this as well</p></div>'
    assert main_text.main_text(page.format(text) + rest) == text


def test_articles_in_named_boilerplate_beside_the_main_one_go():
    text, comment = prose(61, 80), prose(62, 80)
    page = f'<article><p>{text}</p></article><div class="comments-area"><article><p>{comment}</p></article></div>'
    assert main_text.main_text(page) == text


def test_minimum_cut_is_the_cheapest_labelling():
    for seed in range(40):
        draw = random.Random(seed)
        terminal = [draw.uniform(-3, 3) for _ in range(7)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(7) for b in range(a) if draw.random() < 0.4]
        cost = lambda on: (sum(abs(t) for t, x in zip(terminal, on) if (t > 0) != x) + sum(c for a, b, c in edges if on[a] != on[b]))
        best = min(cost([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert cost(main_text.minimum_cut(terminal, edges)) == pytest.approx(best)


def test_phrase_index_finds_every_place():
    text = np.random.default_rng(2).integers(1, 4, 400)
    text[200:300] = text[:100]
    phrases = np.array([text[i:i + 5] for i in range(0, 390, 7)] + [[9] * 5])
    which, at = phrase_index.PhraseIndex(text).find(phrases)
    windows = np.lib.stride_tricks.sliding_window_view(text, 5)
    want = sorted((k, int(i)) for k, p in enumerate(phrases) for i in np.flatnonzero((windows == p).all(1)))
    assert sorted(zip(which.tolist(), at.tolist())) == want


def test_benchmark_text_is_found_and_cut(spark):
    items = [(1, prose(70, 30)), (2, "short Item here"), (None, prose(71, 12)), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    part = " ".join(items[0][1].split()[5:20])
    docs = documents(spark, [(1, f"Before. {part}, after"), (2, "a short item HERE!"), (3, prose(99, 40)), (4, None),
                             (5, " ".join(items[0][1].split()[:9])), (6, items[2][1])])
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert [([tuple(s) for s in found[i].spans], found[i]["items"]) for i in range(1, 7)] == [
        ([(1, 16)], ["1"]), ([(1, 4)], ["2"]), ([], []), ([], []), ([], []), ([(0, 12)], [])]
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, benchmark).collect()}
    assert cut == {1: "Before. , after", 2: "a !", 3: prose(99, 40), 4: None, 5: " ".join(items[0][1].split()[:9])}
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).filter("size(spans) > 0").count() == 0


def test_benchmark_search_against_plain_windows_in_any_number_of_blocks(spark, monkeypatch):
    """Texts over four words, so that short items and whole windows occur often."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices("abcd", k=n))
    items = [(i, text(rng.choice([3, 5, 9, 10, 12]))) for i in range(25)] + [(25, None), (26, " . ")]
    texts = [(i, text(rng.randrange(60))) for i in range(60)] + [(60, items[4][1]), (60, items[4][1]), (61, None)]
    want = {}
    for doc, body in texts:
        words, hit, found = (body or "").split(), set(), set()
        for item, phrase in items:
            phrase = (phrase or "").replace(".", "").split()
            size = min(10, len(phrase))
            windows = {tuple(phrase[k:k + size]) for k in range(len(phrase) - size + 1)} if phrase else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        want[doc] = (len(words), hit, sorted(found))
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    cuts = []
    for size in (1 << 20, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = decontamination.benchmark_hits(docs, benchmark).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, {w for s in r.spans for w in range(s.first, s.end)}, r["items"]) == want[r.doc_id]
        cuts.append(sorted(map(str, decontamination.remove_benchmark_text(docs, benchmark).collect())))
    assert cuts[0] == cuts[1]


def test_repeated_passages_go_after_their_first_place(spark):
    long, parts = prose(1, 60), [prose(2, 20), prose(3, 20), prose(4, 20)]
    texts = [(1, f"{prose(10, 9)}\n{long}\n{prose(11, 70)}"), (2, "\n".join([prose(12, 30), *parts, prose(13, 8)])),
             (3, f"{long}\n{prose(14, 45)}"), (4, "\n".join([prose(15, 60), *parts])), (5, prose(10, 9))]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_runs(documents(spark, texts)).collect()}
    assert [got[i].n_removed for i in range(1, 6)] == [0, 0, 1, 3, 0]
    assert got[3].text == prose(14, 45) and got[4].text == prose(15, 60)


def test_passage_goes_whole_where_its_start_stands_still_earlier(spark):
    long = prose(20, 60)
    texts = [(1, long), (2, f"{prose(30, 50)}\n{long}\nshort end"), (3, f"{long}\nshort end\n{prose(31, 50)}")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_runs(documents(spark, texts)).collect()}
    assert [got[i].n_removed for i in (1, 2, 3)] == [0, 1, 2]
    assert got[2].text == f"{prose(30, 50)}\nshort end" and got[3].text == prose(31, 50)


def test_personal_data(spark):
    texts = [(i, f"{prose(i, 12)} token = \"{hashlib.sha1(b'%d' % i).hexdigest()}\" {prose(i, 9)} {'ab' * 9}") for i in range(60)]
    texts += [(100, "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 x 4111-1111 11111111, +1 (2) 345-6789) x 4111111111111112")]
    texts += [(101, f"bare {hashlib.sha1(b'x').hexdigest()} end")]
    got = {r.doc_id: r for r in personal_data.personal_data_report(documents(spark, texts)).collect()}
    text = dict(texts)[100]
    kinds = [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111-1111 11111111"),
             ("phone", "+1 (2) 345-6789")]
    assert got[100].spans == ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in kinds)
    assert got[100].base_sha256 == hashlib.sha256(got[100].spans.encode()).hexdigest()
    assert all(got[i].spans.count("secret") == 1 for i in range(60))


def test_rare_secrets_are_found_in_a_large_table(spark):
    # The keys are made up for the test.
    texts = [(i, f"{prose(i, 12)} {'ab' * 9} {prose(i, 3)}") for i in range(3000)]
    texts += [(i, f"{prose(i, 12)} token = \"{hashlib.sha1(b'%d' % i).hexdigest()}\"") for i in range(3000, 3030)]
    found = personal_data.find_personal_data(documents(spark, texts), sample_docs=40).filter("size(secret) > 0")
    assert {r.doc_id for r in found.collect()} == set(range(3000, 3030))


def test_long_quoted_values_may_be_secrets(spark):
    value = "a1!" * 90  # made up for the test
    row = documents(spark, [(1, f'password = "{value}"')]).select(personal_data.candidates(F.col("text")).alias("found")).first()
    assert [s["found"] for s in row["found"]] == [value]


def test_near_duplicates_equal_all_pairs(spark):
    draw, texts = random.Random(5), []
    for i in range(160):
        words = prose(i % 40, 60).split()
        for _ in range(draw.choice([0, 1, 2, 3, 6])):
            words[draw.randrange(60)] = draw.choice(VOCABULARY)
        texts.append((i, " ".join(words)))
    texts += [(200, "a b"), (201, "A  b"), (202, "b a"), (203, None), (204, "")]
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if root[b] < root[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b]
        if all(root[root[a]] == root[a] for a in root):
            break
    got = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_sketches_keep_similar_sets_and_rule_out_others(spark):
    random_sets, sign = np.random.default_rng(3), near_dedup.Signatures()
    rows = []
    for size in [8, 80, 150, 800, 6000] * 20:
        for percent in (75, 60):
            shared = -(-size * percent // 100)
            hashes = random_sets.integers(0, 1 << 63, size, np.uint64)
            x, y = hashes[:shared + (size - shared) // 2], np.append(hashes[:shared], hashes[shared + (size - shared) // 2:])
            rows.append((size, percent == 75, sign(x)[1].tolist(), sign(y)[1].tolist()))
    got = spark.createDataFrame(rows, "size long, similar boolean, x array<long>, y array<long>").select(
        "size", "similar", near_dedup._may_link(F.col("x"), F.col("y")).alias("open")).collect()
    assert all(r.open for r in got if r.similar)
    assert not any(r.open for r in got if not r.similar and r.size in (80, 150))


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


def test_quality_on_held_out_documents(spark):
    texts = [(i, prose(i, 50).upper().replace(" ", "!! ") if i % 4 == 0 else prose(i, 50) + ".") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    rows = quality.quality_scores(documents(spark, [*texts, (900, None)]), labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)
    assert {r.score for r in quality.quality_scores(documents(spark, texts), labels.limit(0)).collect()} == {0.5}
