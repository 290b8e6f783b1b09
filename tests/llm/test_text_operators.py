"""Corpus operators against plain Python on small rows that the tests make up."""

import hashlib
import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsemart.llm import benchmark_leaks, fingerprints, lines, near_duplicates, packing, passages, personal_data, tokens, toxicity, warc
from pulsemart.llm.edits import prefix_distance, within

WORDS = "alpha beta gamma delta omega river stone light winter summer paper glass north south".split()


def made_texts(n: int, seed: int) -> list[tuple]:
    """Invented documents: fresh text, copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    fresh = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(k))
    shared = fresh(30)
    rows = []
    for i in range(n):
        text = fresh(rng.randint(1, 80))
        if i and i % 4 == 0:
            words = rng.choice(rows)[1].split()
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif i and i % 5 == 0:
            text = rng.choice(rows)[1]
        elif i % 7 == 0:
            text += "\n" + shared + "\n" + fresh(5)
        rows.append((i, text))
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \t\n"), (None, rows[0][1]), (3, rows[3][1]), (3, "another text with the same id"), (n + 3, "w " * 20000)]


@pytest.fixture(scope="module")
def rows():
    return made_texts(120, 1)


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return frame.withColumn("component_id", F.lit("a column of the input")).withColumn("row_id", F.lit(1))


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_passages_match_brute_force(docs, rows):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12) if i is not None else ():
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if i is not None and first[tuple(words[k : k + 13])] < i for j in range(13)}
        expected.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    for bits in (20, 16):  # the smaller sketch is nearly full
        assert ordered(passages.remove_repeated_passages(docs, sketch_bits=bits).collect()) == ordered(expected)


def brute_components(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    part = list(range(len(rows)))

    def root(i):
        return i if part[i] == i else root(part[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part[root(i)] = root(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)].append(doc_id)
    return [(rows[i][0], len(sets[i]), min((x for x in least[root(i)] if x is not None), default=None)) for i in range(len(rows))]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(docs, rows, words, percent):
    found = near_duplicates.near_duplicates(docs, words, percent)
    assert ordered(found.select("row_id", "n_shingles", "component_id").collect()) == ordered(brute_components(rows, words, percent))


def test_large_group_of_near_copies_keeps_every_link(spark, monkeypatch):
    """Edited copies that mostly differ too much from the group's pivot, compared in several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    rng = random.Random(2)
    base = [f"{rng.choice(WORDS)}{i}" for i in range(90)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(90)] = f"new{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert ordered(found.select("row_id", "n_shingles", "component_id").collect()) == ordered(brute_components(rows, 3, 85))


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    bases = [f"{chr(97 + k % 26) * 5} line {k} with a fairly long text that goes on until its end" for k in range(40)]
    bases += [f"short line {k}" for k in range(20)] + ["", " \t", "é"]
    rows = []
    for i in range(150):
        picked = []
        for _ in range(4):
            line = list(rng.choice(bases))
            for _ in range(rng.randint(0, 3) if line else 0):
                line[rng.randrange(len(line))] = rng.choice(["", "z", "yy"])
            picked.append("".join(line))
        rows.append((i, "\n".join(picked)))
    rows += [(None, rows[0][1]), (500, None), (501, ""), (3, rows[3][1])]
    first = {}
    for i, text in rows:
        for n, line in enumerate((text or "").encode().split(b"\n")):
            if i is not None and line.strip():
                first[line] = min(first.get(line, (i, n)), (i, n))
    near = {x: min(place for y, place in first.items() if within(x, y, 2 if min(len(x), len(y)) >= lines.LEAST_BYTES else 0)) for x in first}
    expected = []
    for i, text in rows:
        own = text.split("\n") if text is not None else []
        kept = [x for n, x in enumerate(own) if i is None or near.get(x.encode(), (i, n)) >= (i, n)]
        expected.append((i, None if text is None else "\n".join(kept), len(own) - len(kept)))
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), sketch_bits=20)
    assert ordered(found.select("row_id", "kept_text", "n_dropped").collect()) == ordered(expected)


@pytest.mark.parametrize("remove", [lines.remove_repeated_lines, passages.remove_repeated_passages])
def test_sketches_reach_the_driver_in_small_parts(spark, monkeypatch, remove):
    """Few texts are summed in few tasks, and a whole sketch of 32 MB from one of them would fill the driver's memory."""
    kind, sizes = type(spark.range(0)), []
    fetch = kind.toLocalIterator

    def measured(frame, *args, **kwargs):
        sizes.extend(frame.rdd.mapPartitions(lambda part: [sum(len(r.marks) for r in part)]).collect())
        return fetch(frame, *args, **kwargs)

    monkeypatch.setattr(kind, "toLocalIterator", measured)
    texts = [(i, "\n".join(" ".join(f"word{i % 50}x{n}x{k}" for k in range(20)) for n in range(50))) for i in range(200)]
    kept = remove(spark.createDataFrame(texts, "doc_id long, text string").repartition(2))
    assert kept.where("length(kept_text) > 0").count() == 50
    assert sum(sizes) > 8 << 20 and max(sizes) < 1 << 20


def test_edit_distances_match_the_table():
    def last_row(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row

    rng = random.Random(3)
    for _ in range(2000):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 14))) for _ in "ab")
        row = last_row(a, b)
        assert prefix_distance(a, b)[0] == min(row) or not a
        assert [within(a, b, k) for k in (1, 2, 3)] == [row[-1] <= k for k in (1, 2, 3)]


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, 256).toPandas().sort_values(["sequence_id", "offset"])
    totals = pieces.groupby("sequence_id").length
    assert (totals.cumsum() - pieces.length == pieces.offset).all()
    assert totals.sum().max() <= 256
    assert 256 * len(totals.sum()) < 1.03 * totals.sum().sum() + 256
    found = defaultdict(list)
    for p in pieces.itertuples():
        found[None if np.isnan(p.doc_id) else int(p.doc_id), p.doc_tokens].append((p.start, p.length, p.ids_crc32))
    expected = defaultdict(list)
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        expected[i, len(ids)].append(ids)
    assert found.keys() == expected.keys()
    for key, texts in expected.items():
        assert sum(n for _, n, _ in found[key]) == len(texts) * key[1]
        assert all(any(crc32(ids[s : s + n].tobytes()) == crc for ids in texts) for s, n, crc in found[key])


def test_patterns_fill_sequences():
    sizes, counts = np.array([3, 5, 7]), np.array([100.0, 80.0, 60.0])
    patterns, used = packing.solve(sizes, counts, 15)
    assert (sizes @ patterns <= 15).all()
    assert np.allclose(patterns @ used, counts)
    assert used.sum() <= sizes @ counts / 15 * 1.01


def test_token_counts_match_the_library(spark, rows):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["<|endoftext|> a", "<|ENDOFTEXT|>", "İİ ΣΣ é", "a\x1cb !\x1c!", "a b c", "it's IT'S"]
    rows = [*rows, *((900 + i, x) for i, x in enumerate(odd))]
    counts = tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert ordered(counts.collect()) == ordered(expected)


#: Made-up contact details, card numbers and addresses; none belongs to anyone.
PERSONAL = [
    None, "", "a@b.c_d@e.f x@y.z.@q.r", "\U0001f600 call +49 (30) 123-456-789 or 1.2.3.4.5.6.7.8 0001.2.3.4 999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 1 2 3", "9" * 30000, "a" * 30000, "a.b@" * 5000, "1." * 9000, "+1" + " " * 30000,
]


def test_personal_data_matches_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = [int(x) for x in re.sub("[^0-9]", "", found)]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits)))
        checks = {"ip": lambda: max(map(int, found.split("."))) <= 255, "card": lambda: 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15}
        return checks.get(kind, lambda: True)()

    texts = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in personal_data.find_personal_data(texts).collect():
        text = PERSONAL[row.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m.group())]
        assert [(x.kind, x.start, x.end) for x in row.found if x.kind != "iban"] == expected


def test_ibans_and_context_words(spark):
    rows = [(0, "IBAN of the account: GB82 WEST 1234 5698 7654 32."), (1, "GB82WEST12345698765432"), (2, "GB83WEST12345698765432")]
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ibans = {i: [(x.start, x.end) for x in spans if x.kind == "iban"] for i, spans in found.items()}
    assert ibans == {0: [(21, 48)], 1: [(0, 22)], 2: []}
    assert found[0][-1].score > found[1][-1].score


def test_ibans_end_where_their_country_says(spark):
    """Well-known example IBANs, with capital letters and digits right after and before them."""
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    texts = [f"{british} Please pay", f"{british} BIC ABCDEF", f"{british} {german} 12 EUR", f"DE12 {british}", f"{british}1", f"é {german} A"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.found if x.kind == "iban"] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: [british], 1: [british], 2: [british, german], 3: [british], 4: [], 5: [german]}


def test_fingerprints_tell_edited_texts_from_others(docs, rows):
    found = fingerprints.compare_with_next(docs).toPandas()
    texts = sorted(((i is not None, i or 0, (t or "").encode()), t or "") for i, t in rows)
    texts = [t for _, t in texts]
    expected = [t[: len(t) - len(t) // 2] + texts[(i + 1) % len(texts)][: len(t) // 2] for i, t in enumerate(texts)]
    assert sorted(found.edited_text) == sorted(expected)
    assert found.groupby("text").anchors.apply(lambda x: len({tuple(a) for a in x})).max() == 1
    long = found[found.text.str.len() > 100]
    assert long.near_edited.mean() > 0.2 > long.near_next.mean()


def test_fingerprints_cover_the_whole_of_long_texts(spark):
    """Any one changed word shows, and the likeness counts all anchors of both texts."""
    words = [f"{w}{i}" for i in range(400) for w in ("boat", "river", "stone")]
    texts = [" ".join(words)] + [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 1200, 100)]
    found = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r for r in found.collect()}
    assert len({tuple(r.anchors) for r in found.values()}) == len(texts)
    for i, row in found.items():
        a, b = set(row.anchors), set(found[(i + 1) % len(texts)].anchors)
        assert len(a) > 400 and row.near_next == len(a & b) / len(a | b) < 1


def test_leaks_are_found_after_edits(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice(WORDS) + chr(97 + rng.randrange(26)) for _ in range(30))) for i in range(60)] + [(98, None), (99, " ")]
    rows = [(100, None), (101, ""), (102, "nothing of interest here")]
    for i, text in items[:60]:
        letters = list(text)
        for _ in range(len(text) // 30):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "ab"])
        rows += [(1000 + i, f"before {text.upper()}  after"), (2000 + i, f"before {''.join(letters)} after")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.row_id, r.item_id) for r in benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert {(1000 + i, i) for i in range(60)} <= found
    assert sum((2000 + i, i) in found for i in range(60)) >= 54
    assert all(doc % 1000 == item for doc, item in found)


def least_edits(item: str, text: str) -> int:
    """Edits between an item and the nearest stretch of a text, by the full table."""
    item, text = (np.frombuffer(" ".join(x.lower().split()).encode(), np.uint8) for x in (item, text))
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, x in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != x))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
    return int(row.min())


@pytest.mark.parametrize("part_bytes", [benchmark_leaks.PART_BYTES, 1500])
def test_leaks_equal_an_exhaustive_search(spark, monkeypatch, part_bytes):
    """Invented items with up to 11% of their letters edited, in even steps or anywhere, and short ones."""
    monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    fresh = lambda n: " ".join("".join(rng.choice("etaoinshrd") for _ in range(rng.randint(1, 9))) for _ in range(n))
    items = [(i, fresh(rng.randint(14, 60))) for i in range(40)] + [(50, "qu zu"), (51, "Quick brown wolves"), (52, "seven lazy foxes may jump")]
    rows = [(1, None), (2, " "), (3, fresh(400)), (4, "one qu  zu"), (5, "quick  brawn wolves"), (6, "a seven lzy foxes may jumpp b"), (7, "quick grown wolfes")]
    for i, text in items[:40]:
        for even in (True, False):
            letters, n = list(text), int(len(text) * rng.uniform(0.02, 0.11))
            for at in [int((x + 0.5) * len(text) / n) for x in range(n)] if even else rng.sample(range(len(text)), n):
                letters[at] = rng.choice(["", "x", letters[at] + "y"])
            rows.append((100 * (i + 1) + even, f"{fresh(20)} {''.join(letters)} {fresh(3)}"))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.row_id, r.item_id): r.edits for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    every = {(d, i): least_edits(item, text or "") for d, text in rows for i, item in items}
    every = {k: n for k, n in every.items() if n <= int(0.1 * len(dict(items)[k[1]]))}
    assert found.items() <= every.items()
    assert len(found) >= 0.95 * len(every) > 60
    assert {k for k in every if k[1] >= 50} <= found.keys()


def test_letters_of_a_slice_of_texts():
    texts = ["One  Two", None, "", " \tÉ b\n", "x", "THREE four "] * 50
    found = benchmark_leaks.plain_letters(pa.array(texts).slice(7, 200))
    got = [found.data[a:b].tobytes().decode().strip() for a, b in zip(found.bounds, found.bounds[1:], strict=False)]
    assert got == [" ".join((x or "").encode().lower().decode().split()) for x in texts[7:207]]
    assert len(found.words) == sum(len((x or "").split()) for x in texts[7:207])


def test_leaks_are_found_across_wide_gaps(spark):
    item = " ".join(f"{x}{i}" for i, x in enumerate(WORDS))
    rows = [(1, item.replace(" ", " " * 30)), (2, item.replace(" ", "\n" * 2000, 1)), (3, f"a {item}")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert sorted((r.row_id, r.first_word, r.edits) for r in found) == [(1, 0, 0), (2, 0, 0), (3, 1, 0)]


def test_toxicity_on_held_out_texts(spark):
    """Insults that the test makes up, among words that both classes share."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice("abcdef") for _ in range(rng.randint(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["zorgling", "blatwit", "grunkle"]) + rng.choice(["", "s", "er"]))
        rows.append((i, " ".join(words), int(toxic), "en"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.train(frame.where("doc_id < 600"))
    scored = toxicity.score(frame.where("doc_id >= 600").drop("toxic"), model).collect()
    right = np.mean([(r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in scored])
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "w " * 50000)], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.train(frame.where("false")).scores(np.zeros((0, 2), np.int32), np.array([0, 0]))[0] < 0.5


def test_toxicity_learns_from_every_labelled_text(spark):
    """Thousands of made-up insults, each in four labelled texts, are told from harmless words as rare."""
    rng = random.Random(7)
    mild = lambda: [f"word{rng.randrange(300)}" for _ in range(5)]
    harmless = lambda: f"word{10000 + rng.randrange(30000)}"
    rows = [(i, " ".join([*mild(), f"word{1000 + i % 3000}"]), 1, "en") for i in range(12000)]
    rows += [(i, " ".join([*mild(), harmless()]), 0, "en") for i in range(12000, 18000)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string"))
    new = [(i, " ".join([*mild(), f"word{1000 + i}" if i < 3000 else harmless()])) for i in range(4000)]
    scored = toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    right = [(r.toxicity >= toxicity.THRESHOLD) == (r.doc_id < 3000) for r in scored]
    assert np.mean(right) > 0.95


def test_texts_without_labels_stay_where_they_are(spark):
    """Only made-up texts with a label to learn are moved when labels and texts are joined, and none of those is lost."""
    docs = spark.createDataFrame([*((i, f"text {i}", "en") for i in range(3000)), (None, "no id", "en"), (40, "again", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([*((i, i // 10 % 2) for i in range(0, 4000, 10)), (40, 1), (None, 1)], "doc_id int, toxic int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = toxicity.labelled_documents(docs, labels)
        found = joined.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    learned = [i for i in range(0, 3000, 10) if crc32(str(i).encode()) % 3 != 1]
    expected = [(i, f"text {i}", "en", i // 10 % 2) for i in learned]
    expected += [(40, "text 40", "en", 1), (40, "again", None, 0), (40, "again", None, 1)]
    assert ordered(found) == ordered(expected)

    def moved(node):
        """Rows that exchanges with texts have written."""
        children = [node.children().apply(i) for i in range(node.children().size())]
        own = node.nodeName() == "Exchange" and "text#" in node.output().toString()
        return sum(map(moved, children)) + (node.metrics().apply("shuffleRecordsWritten").value() if own else 0)

    assert len(learned) <= moved(joined._jdf.queryExecution().executedPlan()) < len(learned) + 20


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    long = "<p>a page that many addresses share, é</p>" * 40
    rows = [(i, f"http://x.example/{i}", long if i % 3 == 0 else f"<p>{i}</p>" * (i * 20)) for i in range(40)]
    rows += [(50, None, None), (51, "http://x.example/a b\r\nc", ""), (None, None, long), (39, "http://x.example/39", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = []
    for run, parts in (("a", 3), ("b", 7)):
        folder = f"file://{tmp_path}/{run}"
        manifest = warc.write_pages(pages.repartition(parts), folder, file_bytes=2000)
        manifests.append(ordered(manifest.select("name", "records", "sha1").collect()))
        assert sorted(os.listdir(tmp_path / run)) == [x[0] for x in manifests[-1]]
        found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.html) for r in warc.read_pages(manifest, folder).collect()}
        expected = set()
        for i, _, html in rows:
            body = (html or "").encode()
            revisit = html == long and i is not None and i != 39
            expected.add((i, "revisit" if revisit else "response", 39 if revisit else None, len(body), hashlib.sha1(body).hexdigest(), None if revisit else html or ""))
        assert found == expected
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    results = [
        passages.remove_repeated_passages(docs, sketch_bits=16), near_duplicates.near_duplicates(docs), lines.remove_repeated_lines(docs, sketch_bits=16),
        packing.pack(docs, path), tokens.count_tokens(docs, tokens.tokenizer_path("word_bpe_49k.json")), personal_data.find_personal_data(docs),
        fingerprints.compare_with_next(docs), benchmark_leaks.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_archives_are_split_by_size_whatever_the_ids(spark, tmp_path, monkeypatch):
    """Made-up pages, one of them with an id far beyond the others."""
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    rows = [(i, f"http://example.org/{i}", f"{i % 30} " * 600) for i in range(100)] + [(1 << 62, None, "last"), (-5, "u", None), (None, "u", "x" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_pages(pages, f"file://{tmp_path}/archive")
    assert manifest.select("shard").distinct().count() > 5 and manifest.agg(F.max("records")).first()[0] < 30
    found = warc.read_pages(manifest, f"file://{tmp_path}/archive")
    assert found.rdd.getNumPartitions() > 5
    refers = {r.page_id: r.refers_to for r in found.collect()}
    last = {i % 30: i for i in range(100)}
    assert len(refers) == len(rows) and all(refers[i] == (None if last[i % 30] == i else last[i % 30]) for i in range(100))


def test_no_pages_give_an_empty_archive(spark, tmp_path):
    manifest = warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/archive")
    assert warc.read_pages(manifest, f"file://{tmp_path}/archive").count() == 0


def test_very_long_runs_are_packed_and_searched(spark):
    """Made-up texts: two million spaces, and 200,000 numbers that look like the start of personal data."""
    blank = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    pieces = packing.pack(blank, tokens.tokenizer_path("byte_bpe_50k.json"))
    assert pieces.agg(F.sum("length")).first()[0] == 2_000_002
    numbers = spark.createDataFrame([(1, "+1 23, 1.2.3.4 " * 200_000)], "doc_id long, text string")
    spans = personal_data.find_personal_data(numbers).first().found
    assert [x.start for x in spans if x.kind == "ip"] == list(range(7, 15 * 200_000, 15))
