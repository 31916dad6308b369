"""Each text corpus operator against a plain version of itself, on made-up documents with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm import (
    decontamination, line_dedup, near_duplicates, neighbours, packing, personal_data,
    quality_rules, repeated_passages, subword_likelihood, warc,
)
from spendscope.operators.components import connected_classes
from spendscope.llm.tokens import TokenIds, tokenizer_file

SCHEMA = "doc_id long, text string, n_words string, drops int, _id int, _drops int, `_rejected` int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random prose, copies, near copies, shared lines, and odd ones."""
    rng = random.Random(4)
    syllables = ["ka", "lo", "mi", "ter", "én", "sho", "va", "ru", "ng", "pe"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "."]) for _ in range(n))
    out = [prose(rng.randint(1, 150)) for _ in range(60)]
    shared = prose(40).replace("\n", " ")
    out += [out[0], out[1], out[1].upper(), f"{out[2]}\n  {shared} \n{out[3]}", f"{shared}\n{shared}", f"x\n{shared.upper()}"]
    long = prose(300).split(" ")
    out += [" ".join(long), " ".join(long[:150] + ["new"] + long[151:])]
    out += [None, "", " ", "\n", "\n\n\n", "word", "a b", "é" * 12 + "\n" + "é" * 12, "z " * 3000, "q" * 50_000, "\0 \t\x0b.", "<|endoftext|>  end "]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1, 2, 3, 4) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_benchmark_windows_match_a_plain_search(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    pieces = [" ".join(words(texts[i])[5:40]) for i in range(0, 40, 5)]
    items = [(i, t) for i, t in enumerate([*pieces, "word", "a, B", None, "", "z " * 20])] + [(None, "word"), (0, "a b")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own and item is not None else 0):
            windows[tuple(own[k : k + 13])].add(item)
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (w := tuple(own[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[w]
        want[i] = (len(own), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(own))
    for block in (decontamination.BLOCK_CHARS, 500):
        found = decontamination.benchmark_overlap(docs, benchmark, block_chars=block)
        got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found.collect()}
        assert got == {i: w[:3] for i, w in want.items()}
    verdicts = {r.doc_id: r.contaminated for r in decontamination.contamination(docs, benchmark).collect()}
    assert verdicts == {i: w[3] for i, w in want.items()}


def test_rows_that_share_an_id_keep_their_own_overlap_in_every_block(spark):
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(words[i : i + 13])) for i in range(0, 380, 7)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (1, " ".join(words[:30])), (None, "w1 w2"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    one, many = (
        sorted(map(str, decontamination.benchmark_overlap(docs, benchmark, block_chars=size).collect())) for size in (10**6, 400)
    )
    assert one == many and len(one) == len(rows)


def test_many_overlapping_spans_merge_in_one_sweep():
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    many = [{"start": i, "end": i + 13} for i in range(300_000, 0, -1)]
    lists = [[], many, [{"start": 5, "end": 7}, {"start": 1, "end": 3}, {"start": 3, "end": 4}], []]
    batch = pa.RecordBatch.from_arrays([pa.array(lists, span)], names=["spans"])
    (merged,) = decontamination._with_merged_spans([batch])
    assert merged.column("spans").to_pylist() == [
        [], [{"start": 1, "end": 300_013}], [{"start": 1, "end": 4}, {"start": 5, "end": 7}], []
    ]


def test_repeated_lines_go_from_all_but_the_first_document(docs, texts):
    white = " \t\n\x0b\x0c\r"
    key = lambda line: lower(line.strip(white))
    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want
    hashes = line_dedup.line_hashes(docs, 10)
    split = line_dedup.repeated_lines(hashes, shard_keys=7, group_probes=5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, line_dedup.repeated_lines(hashes).collect()))


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64)
    perfect = line_dedup.PerfectHash.unpack(line_dedup.PerfectHash.build(keys).pack())
    assert sorted(perfect(keys)) == list(range(5_000))


def test_near_duplicate_classes_are_the_components_of_all_similar_pairs(docs, texts):
    def shingles(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return Counter(tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))) if own else Counter()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if sets[i] and (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total():
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(label))
    assert len(set(label)) < len(texts) - 2


def test_signatures_agree_as_often_as_the_multisets_are_similar():
    rng = np.random.default_rng(3)
    a = rng.integers(1, 9, 150)
    b = np.where(rng.random(150) < 0.6, a, rng.integers(1, 9, 150))
    shingle, owner = near_duplicates.mix(np.arange(150, dtype=np.uint64)), np.zeros(150, np.int64)
    one, two = (near_duplicates.signatures(shingle, owner, w, 1, 4_000) for w in (a, b))
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_connected_classes_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.node: r["class"] for r in connected_classes(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_packing_places_every_token_once(docs, texts):
    definition = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    pieces = packing.pieces_of(docs, definition, capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    back, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(back[r.doc_id]) and (r.length == 64 or r.piece == 0)
        back[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert back == dict(enumerate(ids))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= math.ceil(sum(map(len, ids)) / 64) + 2


def test_kept_words_give_the_ids_of_the_whole_text(texts):
    encode = TokenIds(tokenizer_file("byte_bpe_50k.json"))
    odd = ["a  b", "a \n b", " a", "a ", "\n \n", "it's 12 o'clock", "tab\tled \t x", "中 文 🙂"]
    every = [t or "" for t in texts] + odd
    assert encode(every) == [encode.encode_whole(t) for t in every]


def test_names_of_special_tokens_give_their_ids():
    definition = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    odd = ["one<|endoftext|>two", "a  <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext|", "x\n<|endoftext|>\n"]
    want = [plain.encode(t, add_special_tokens=False).ids for t in odd]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in TokenIds(definition)(odd)] == want
    assert want[0].count(50256) == 1


def test_very_long_white_space_gives_the_ids_of_the_tokenizer():
    definition = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    odd = ["a" + " " * 2_000_000 + "b", " " * 30_000, "x\n" + "\n" * 20_000 + "y z", "\t" * 12_000 + "<|endoftext|> " + " " * 10_001]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in TokenIds(definition)(odd)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_plain_personal_data_matches_the_patterns():
    # Invented addresses and numbers.
    pieces = ["ab.c@x-y.example", "@", "a@b", "a@b.c.d@e.f", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (202) 555-0100", "+12", "text", " ", "7", ".", "-"]
    rng = random.Random(2)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return [True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and personal_data.luhn(digits), 10 <= len(digits) <= 15][kind]

    for _ in range(3_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 6)))
        want = [(*m.span(), k) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.plain_spans(text) == sorted(want, key=lambda s: (s[0], s[2])), text


@pytest.mark.parametrize(
    "text,found",
    [
        ("write to jo [at] mail [dot] example now", "jo [at] mail [dot] example"),
        ("é write jo at mail dot example", "jo at mail dot example"),
        ("write jo[@]mail[.]example", "jo[@]mail[.]example"),
        ("ask ｊｏ@mail.example", "ｊｏ@mail.example"),
        ("host one nine two dot one six eight dot one dot one is down", "one nine two dot one six eight dot one dot one"),
        ("host 192.168.one.one is down", "192.168.one.one"),
        ("call +1 (two zero two) 555-0100 now", "+1 (two zero two) 555-0100"),
        ("call +one 202 555 0100 now", "+one 202 555 0100"),
        ("card 4111 1111 1111 111 one, thanks", "4111 1111 1111 111 one"),
        ("room two one [at] mail [dot] example", "one [at] mail [dot] example"),
        ("call +1 two zero two five five five zero one zero zero", "+1 two zero two five five five zero one zero zero"),
    ],
)
def test_disguised_personal_data_is_found_in_place(text, found):
    # Invented addresses and numbers.
    plain, every = personal_data.find_spans(text)
    assert [text[a:b] for a, b, _ in every] == [found]


def test_prose_holds_no_disguised_data():
    assert personal_data.find_spans("We met at noon, one two three, and the dot at the end. (at) last") == ([], [])


def test_archives_give_back_every_page(spark, scratch):
    pages = [(3, "http://a/ b\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "y" * 300_000), (9, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, f"file://{scratch}/a", archive_bytes=10)
    rows = {r.page_id: r for r in warc.read_archives(files).collect()}
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for i, r in rows.items():
        first = min(k for k, p in payloads.items() if p == payloads[i])
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert (r.payload_bytes, r.payload_digest, r.digest_ok) == (len(payloads[i]), warc.digest(payloads[i]), True)
        assert r.payload == (payloads[i] if first == i else None)
    assert rows.keys() == payloads.keys()


def test_passages_are_cut_where_they_repeat(spark):
    # Invented sentences.
    passage = "The quick fox runs over nine low hills today. Then it rests near the old river bank. A crow watches from its high tree until dusk comes slowly. "
    rows = [(1, f"Start here. {passage}End."), (2, f"Something else begins this text {passage}And more"), (3, "The quick fox runs over nine low hills today."), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs, min_words=15)
    row, = found.collect()
    assert (row.doc_id, row.kept_doc_id) == (2, 1)
    assert rows[1][1][row.start : row.end].split() == passage.split()
    left = {r.doc_id: r.text for r in repeated_passages.without_passages(docs, found).collect()}
    assert left[2] == rows[1][1][: row.start] + rows[1][1][row.end :] and left[1] == rows[0][1] and left[4] is None


def test_a_short_sentence_that_stands_once_stays(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(30)) + "." for c in "ab")
    rows = [(1, f"{first} {second}"), (2, f"{first} Not true! {second}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs))
    assert {r.doc_id: (r.text or "").strip() for r in left.collect()} == {1: rows[0][1], 2: "Not true!"}


def test_passages_within_sentences_are_found_to_their_edges(spark):
    # Invented words.
    words = [f"Wé{i}" for i in range(90)]
    rows = [(1, "é " + " ".join(words)), (2, "other start, " + " ".join(words[20:60]).upper() + " other end"), (3, " ".join(words[:24]) + " x")]
    row, = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert rows[1][1][row.start : row.end] == " ".join(words[20:60]).upper()
    assert (row.doc_id, row.n_words, row.kept_doc_id, row.kept_start) == (2, 40, 1, rows[0][1].index("Wé20"))


def test_every_repeated_run_is_found_in_texts_of_few_words(spark, monkeypatch):
    # Invented texts, some of them periodic, without marks that end a sentence.
    monkeypatch.setattr(repeated_passages, "BUCKET_CHARS", 500)
    rng, size = random.Random(8), 7
    texts = [" ".join([f"x{i}", *rng.choices(["a", "bé", "ccc"], k=rng.randint(0, 60)), f"y{i}"]) for i in range(60)]
    texts += [f"p{i} " + "a bb " * i + "c " * i + f"q{i}" for i in range(12)]
    seen, expected = set(), set()
    for doc, text in enumerate(texts):
        words = [m.span() for m in re.finditer(r"\S+", text)]
        spans = []
        for i in range(len(words) - size + 1):
            start, end = words[i][0], words[i + size - 1][1]
            if text[start:end] in seen:
                if spans and start <= spans[-1][1] + 1:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
            seen.add(text[start:end])
        expected |= {(doc, *span) for span in spans}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs, min_words=size).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == expected and len(found) == len(expected) > 50
    for r in found:
        first = " ".join(texts[r.doc_id][r.start : r.end].split()[:size])
        assert texts[r.kept_doc_id].startswith(first, r.kept_start) and (r.kept_doc_id, r.kept_start) < (r.doc_id, r.start)


def test_texts_without_repeats_take_little_disk(spark):
    # Invented words.
    rng = random.Random(9)
    rows = [(i, " ".join(f"{rng.getrandbits(24):06x}" for _ in range(300))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffled = lambda: {path: path.stat().st_size for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    before = shuffled()
    assert repeated_passages.repeated_passages(docs).count() == 0
    written = sum(size for path, size in shuffled().items() if path not in before)
    assert 0 < written < 1.5 * sum(len(text) for _, text in rows)


def test_base_scores_follow_the_word_counts_and_all_cuts_add_up(docs, texts):
    weights = subword_likelihood.vocabulary_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    training = [i % 3 != 0 for i in range(len(texts))]
    own = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for t in texts]
    counts = Counter(w for words, used in zip(own, training) if used for w in words)
    n, distinct = counts.total(), len(counts)
    for r in subword_likelihood.subword_likelihood(docs, F.col("doc_id") % 3 != 0, weights).collect():
        words = own[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in words), rel=1e-9)
        assert -math.inf < r.score < 0

    def all_cuts(word):
        return 1.0 if not word else sum(math.exp(weights[word[:k]]) * all_cuts(word[k:]) for k in range(1, len(word) + 1) if word[:k] in weights)

    got = subword_likelihood.log_probability("nation", weights, 20)
    assert got == pytest.approx(math.log(all_cuts("▁nation")) + weights["</s>"])


def test_quality_rules_separate_held_out_junk(spark):
    rng = random.Random(5)
    words = ["stone", "river", "light", "carry", "often", "under", "green", "walks"]
    good = lambda: " ".join(rng.choices(words, k=60)) + "."
    rows = [(i, good() if i % 3 else " ".join(w + "%%%" for w in rng.choices(words, k=60)), i % 3 > 0) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows] + [(5, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.score_quality(docs, labels).collect()}
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got.values())
    assert all((got[i].score >= 0.3) == q for i, _, q in rows if got[i].held_out)
    assert quality_rules.fit_rules(spark.createDataFrame([], "label double, " + ", ".join(f"{s} double" for s in quality_rules.STATISTICS))).rules == []


def test_neighbour_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((900, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    for options, least in (({}, 1.0), ({"cell": 200}, 0.9)):
        found = defaultdict(list)
        for r in neighbours.search(table, F.col("id") % 20 == 0, **options).orderBy("id", "rank").collect():
            assert r.score == pytest.approx(vectors[r.id] @ vectors[r.other])
            found[r.id].append(r.other)
        hits = 0
        for i, others in found.items():
            scores = vectors @ vectors[i]
            scores[i] = -np.inf
            hits += len(set(others) & set(np.argsort(-scores)[:20].tolist()))
        assert len(found) == 45 and hits >= least * 20 * 45


def test_the_walk_finds_what_no_link_of_the_query_shows(spark):
    """On a ring, where each vector knows only the next few, neighbours further on are met by walking."""
    angles = np.arange(200) * 2 * np.pi / 200
    vectors = np.stack((np.cos(angles), np.sin(angles)), axis=1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    links = [(i, (i + k) % 200, float(vectors[i] @ vectors[(i + k) % 200])) for i in range(200) for k in (-1, 1)]
    graph = spark.createDataFrame(links, "id long, other long, score float")
    wanted = table.filter("id = 50").select("id")
    found = neighbours.greedy_search(neighbours._halves(table), graph, wanted, beam=8).collect()
    assert {r.other for r in found} == {i for i in range(46, 55) if i != 50}


def test_queries_meet_their_nearest_however_many_cells_there_are(spark):
    vectors = np.random.default_rng(9).standard_normal((3_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    hits = 0
    for r in neighbours.search(table, F.col("id") % 20 == 0, cell=200).collect():
        hits += (vectors @ vectors[r.id] > r.score + 1e-9).sum() <= 20
    assert hits >= 0.9 * 20 * 150


def test_one_large_vector_leaves_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(8).standard_normal((400, 16))
    vectors[7, 3] = 1e8
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbours.search(table, F.col("id") % 20 == 0).collect():
        found[r.id].add(r.other)
    for i, others in found.items():
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        assert others == set(np.argsort(-scores)[:20].tolist())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    weights = subword_likelihood.vocabulary_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    results = [
        decontamination.contamination(docs, spark.createDataFrame([], "item_id long, text string")),
        line_dedup.drop_repeated_lines(docs), near_duplicates.near_duplicate_classes(docs),
        packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json")), personal_data.personal_data(docs),
        repeated_passages.repeated_passages(docs), subword_likelihood.subword_likelihood(docs, F.lit(True), weights),
        quality_rules.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")),
        neighbours.search(neighbours.usable_vectors(spark.createDataFrame([], "i long, v array<float>"), "i", "v"), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_a_disguised_address_stands_beside_the_plain_part_of_it():
    # An invented address with two Cyrillic letters in front.
    plain, every = personal_data.find_spans("to раypal@mail.example, jo@mail.example")
    assert plain == [(5, 22, 0), (24, 39, 0)]
    assert every == [(3, 22, 0), (5, 22, 0), (24, 39, 0)]


def test_many_addresses_in_one_text_take_no_longer_each():
    plain, every = personal_data.find_spans("jo@mail.example " * 100_000 + "jo at mail dot example")
    assert len(plain) == 100_000 and len(every) == 100_001


def test_equal_vectors_are_ranked_by_id(spark):
    rng = np.random.default_rng(8)
    same = rng.standard_normal(16).tolist()
    rows = [(i, same) for i in range(300)] + [(i, (rng.standard_normal(16) / 9).tolist()) for i in range(300, 500)]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(6)
    found = neighbours.search(table, F.col("id") == 150).orderBy("rank")
    assert [r.other for r in found.collect()] == list(range(20))
