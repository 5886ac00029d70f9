"""The corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hubflow.llm import near_duplicates, simple8b
from hubflow.llm.decontamination import benchmark_matches, drop_contaminated, words
from hubflow.llm.mixing import copy_rules, mixed_documents
from hubflow.llm.near_duplicates import near_duplicate_groups, one_per_group
from hubflow.llm.personal_data import find_personal_data
from hubflow.llm.repeated_passages import LENGTH, remove_repeats
from hubflow.llm.secrets import Automaton, find_secrets
from hubflow.llm.similar_vectors import audit_recall, similar_vectors
from hubflow.llm.tokens import WordEncoder, read_tokens, tokenizer_path, write_tokens
from hubflow.llm.toxicity import drop_toxic
from hubflow.llm.web_archives import read_archives, write_archives
from hubflow.session import work_dir

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size int, digest string, n_words int"


def made_up_texts(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    names = ["".join(draw.choices("abcdeéß漢", k=draw.randint(2, 8))) for _ in range(vocabulary)]
    return [" ".join(draw.choices(names, k=draw.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts, exact and near copies, a null, an empty and a long text, repeated rows and a missing id."""
    texts = made_up_texts(1, 60)
    near = [t + " x" for t in texts[:15] if len(t.split()) > 30]
    shared = " ".join(made_up_texts(2, 1, 50))[:300]
    texts += texts[:5] + near + [shared + " " + t for t in texts[20:26]] + ["", None, " \n ", "one", " ".join(texts[:40])]
    rows = [(i * 3 % 997, t, None if i % 7 == 0 else f"s{i % 4}", i, "d", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0], (None, texts[3], "s1", 1, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages(spark, documents, nothing):
    texts = [r["text"] for r in documents.collect() if r["text"] and len(r["text"].split()) > 40]
    items = [(1, " ".join(texts[0].split()[5:20])), (2, texts[1].upper()), (3, "never seen words at all"), (4, None), (5, ""), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(str(i), w[at:at + 10]) for i, t in items if t for w in [words(t.encode())] for at in range(max(1, len(w) - 9))]
    expected = {}
    for row in documents.collect():
        own, hit, found = words((row["text"] or "").encode()), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        expected[row["doc_id"], row["text"] or ""] = (len(own), len(hit), sorted(found))
    got = benchmark_matches(documents, benchmark)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got.collect()) == \
        sorted((str(k[0]), *v) for k, v in expected.items())
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(1 for r in documents.collect() if not expected[r["doc_id"], r["text"] or ""][1])
    assert benchmark_matches(nothing, benchmark).count() == 0
    assert drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("block", [near_duplicates.GROUP_BLOCK, 3])
def test_near_duplicates(documents, nothing, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", block)

    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[i:i + 2]) for i in range(len(own) - 1)} if len(own) > 1 else {tuple(own)} if own else set()

    rows = [(r["doc_id"], shingles(r["text"])) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if similar(a, b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    got = near_duplicate_groups(documents, 2)
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got.collect()) == \
        sorted((str(d), len(s), str(smallest[g])) for (d, s), g in zip(rows, group))
    kept = one_per_group(documents, 2)
    assert kept.columns == documents.columns
    empty = {(d, i) for i, (d, s) in enumerate(rows) if not s}
    assert kept.count() == len({g for (_, s), g in zip(rows, group) if s}) + len(empty)
    assert one_per_group(nothing).count() == 0


def test_texts_that_share_word_pairs(spark, tmp_path):
    """Made-up letters with the same opening: common to all, but not enough to make them alike."""
    opening, draw = "dear sir or madam we write to you today about our new offer of", random.Random(15)
    bodies = [t.split()[:60] for t in made_up_texts(16, 300, 5000) if len(t.split()) > 60]
    texts = [f"{opening} {' '.join(body)}" for body in bodies]
    texts += [f"{opening} {' '.join(w if draw.random() > 0.04 else 'new' for w in body)}" for body in bodies[:60] for _ in range(3)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sets = [set(zip(t.lower().split(), t.lower().split()[1:])) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and similar(a, sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got) == \
        [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert len(set(group)) < len(texts) - 50


def test_repeated_passages(documents, nothing):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in documents.collect()]
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    first = {}
    for doc_id, text in rows:
        for at in range(len(text) - LENGTH + 1):
            piece = text[at:at + LENGTH]
            first[piece] = min(first.get(piece, float("inf")), order(doc_id))
    expected = []
    for doc_id, text in rows:
        gone = {b for at in range(len(text) - LENGTH + 1) if first[text[at:at + LENGTH]] < order(doc_id) for b in range(at, at + LENGTH)}
        expected.append((str(doc_id), len(text), len(gone), bytes(c for i, c in enumerate(text) if i not in gone)))
    got = remove_repeats(documents, with_text=True).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got) == sorted(expected)
    assert any(r["n_removed"] for r in got) and remove_repeats(nothing).count() == 0


def test_word_coding_round_trip():
    draw = np.random.default_rng(3)
    for count in (0, 1, 1023, 1024, 1025, 30_000):
        for most in (1, 2, 300, 50_257, 2 ** 63):
            values = draw.integers(0, most, count, dtype=np.uint64)
            values[:1] = 2 ** 60
            assert (simple8b.decode(*simple8b.encode(values), count) == values).all()


def test_token_files(spark, documents, nothing):
    encoder = WordEncoder(tokenizer_path())
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", " ", "  ", "\n", "\t", ".", "'s", "!", "漢", "1", "<|endoftext|>", "\x1c"], k=12)) for _ in range(3000)]
    assert encoder.encode(texts) == encoder._encode(texts)
    got = read_tokens(write_tokens(documents, tokenizer_path(), work_dir(spark, "test-ids"))).orderBy("start").collect()
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_tokens(write_tokens(nothing, tokenizer_path(), work_dir(spark, "test-ids"))).count() == 0


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = WordEncoder(tokenizer_path())
    names = sorted({w for text in made_up_texts(21, 5) for w in text.split()})
    texts = [" ".join(f" {name}{mark}" for name in names) for mark in ("", ".", ",", "!", "?", ".\nand", ".<|endoftext|>")]
    texts += [" ".join(name + mark for name in names) for mark in ("", ".", ",", "!", "?", ".\nand", "'s")]
    assert encoder.encode(texts) == encoder._encode(texts)
    letters = [name for name in names if "漢" not in name]
    texts = [" ".join(["and", *(name + mark for name in letters)]) for mark in ("", ".", ",", "!", "?", ".\nand")]
    encoder = WordEncoder(tokenizer_path())
    assert encoder.encode(texts) == encoder._encode(texts)
    assert len(encoder.known) <= len(letters) + 10


def test_a_tokenizer_that_puts_a_space_before_texts(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefix.json"))
    texts = ["one. two, three", " one.\nTwo", "", "it's one"]
    ids = [np.frombuffer(i, np.uint32).tolist() for i in WordEncoder(str(tmp_path / "prefix.json")).encode(texts)]
    assert ids == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_white_space_at_the_end_of_a_text(tmp_path):
    tokenizer = Tokenizer(BPE({"a": 0, "Ġ": 1, "Ċ": 2, "ĠĠ": 3, "ĊĠ": 4}, [("Ġ", "Ġ"), ("Ċ", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "spaces.json"))
    texts = ["a  ", "a\n ", "  ", "a ", "a  a", "a   a", "a\n a", " a"]
    ids = [np.frombuffer(i, np.uint32).tolist() for i in WordEncoder(str(tmp_path / "spaces.json")).encode(texts)]
    assert ids == [tokenizer.encode(text).ids for text in texts]


def test_web_archives_in_small_splits(spark):
    # Made-up pages; one payload imitates the start of an archive member.
    pages = [(i, f"http://x/{i} \n", f"<p>{i % 5}</p>" * (i % 9) * 50) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (None, "u", "<p>"), (102, "u", "WARC/1.1\r\n\r\n\x1f")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = write_archives(df, work_dir(spark, "test-archives"))
    payload = {i: (h or "").encode() for i, _, h in pages}
    last = {}
    for i, h in payload.items():
        last[h] = max(last.get(h, -1), -1 if i is None else i)
    expected = sorted((str(i), len(h), str(last[h]) if i is not None and i < last[h] else "None") for i, h in payload.items())
    for split in (97, 1000, 10 ** 9):
        got = read_archives(files, split).collect()
        assert sorted((str(r["page_id"]), r["payload_bytes"], str(r["refers_to"])) for r in got) == expected
    assert read_archives(write_archives(df.limit(0), work_dir(spark, "test-archives"))).count() == 0


def test_mix(documents, nothing):
    documents = documents.dropDuplicates(["doc_id", "text"])  # rows repeated in full are taken alike, whatever the target
    sources, _ = copy_rules(documents)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in sources.collect()}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * sum(s for _, s in targets.values())) < 1e-6
    mix = mixed_documents(documents).collect()
    assert mixed_documents(documents).columns == documents.columns
    for source, (target, size) in targets.items():
        # Documents are taken whole, so the largest one limits how close a source comes.
        largest = max(len((r["text"] or "").split()) for r in documents.where(F.col("source").eqNullSafe(source)).collect())
        taken = sum(len((r["text"] or "").split()) for r in mix if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= largest / 2
    assert mixed_documents(nothing).count() == 0


def test_personal_data(spark):
    # Made-up contact data.
    texts = ["mail a.b@c.de_x@y.org now", "é漢 10.0.0.255, 1.2.3.256 +1 (555) 010-9999", "4539 1488 0343 6467", "IBAN GB82 WEST 1234 5698 7654 32",
             "ssn 123-45-6789", "id 123-45-6789", "a@b" + ".c" * 20_000, "9" * 50_000, None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r.asDict() for r in find_personal_data(df).collect()}
    places = lambda i, kind: [(s["start"], s["end"]) for s in rows[i][kind]]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for i in (0, 6):
        assert places(i, "email") == [m.span() for m in email.finditer(texts[i])]
    assert places(1, "ip") == [(3, 13)] and places(1, "phone") == [(25, 42)] and places(2, "card") == [(0, 19)]
    assert places(3, "iban") == [(5, 32)] and places(4, "ssn") == [(4, 15)] and places(5, "ssn") == []
    assert not any(rows[i][kind] for i in (7, 8, 9) for kind in rows[i] if kind != "doc_id")


def test_many_addresses_in_one_text(spark):
    # Made up for the test: more addresses than one list of matches holds.
    text = "".join(f"漢 a{n}@b.cd " for n in range(1000))
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["start"], s["end"]) for s in found["email"]] == [m.span() for m in re.finditer(r"a[0-9]+@b\.cd", text)]


def test_secrets(spark):
    # Made-up credentials.
    draw = random.Random(5)
    keys = ["AKIA" + "".join(draw.choices("ABCDEFGHIJ234567", k=16)) for _ in range(200)]
    automaton = Automaton(keys[:150])
    assert min(map(automaton.fit, keys[150:])) > automaton.fit("a-plain-word-1234567")
    texts = [f"key {k}" for k in keys] + ["password = 'hunter2hunter2'", "token: short", "f" * 40, None, "", "ordinary words only"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in find_secrets(df).collect()}
    assert all(found[i] == [("access", 4, 24)] for i in range(200))
    assert [found[i] for i in range(200, 206)] == [[("assign", 0, 26)], [], [("hex", 0, 40)], [], [], []]
    assert find_secrets(df.limit(0)).count() == 0


def test_toxicity(spark, nothing):
    # Made-up insults mark the toxic texts.
    draw = random.Random(6)
    texts = [t + (f" {draw.choice(['grumblo', 'grumblix', 'snarfle'])} " if i % 4 == 0 else "") for i, t in enumerate(made_up_texts(7, 1000))]
    docs = spark.createDataFrame([*((i, t, "s", 1, "d", 1) for i, t in enumerate(texts)), (2000, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 3 % 2, int(i % 4 == 0)) for i in range(800)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    kept = drop_toxic(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    held_out = set(range(800, 1000))
    assert kept.columns == docs.columns and 2000 in ids
    assert len(ids & held_out & set(range(0, 1000, 4))) <= 1 and len(ids & held_out) >= 149
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count() and drop_toxic(nothing, labels).count() == 0
    assert drop_toxic(docs.withColumn("Categories", F.lit(1)), labels.limit(0)).columns == [*docs.columns, "Categories"]


def test_similar_vectors(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([centres[draw.integers(0, 40, 600)] + 0.15 * draw.normal(size=(600, 16)), centres[:1].repeat(30, 0)])
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    found = similar_vectors(df)
    got = {r["vec_id"]: r["n_links"] for r in found.collect()}
    counts = np.array([got[i] for i in range(len(vectors))])
    assert (counts <= links).all() and counts.sum() >= 0.95 * links.sum()
    assert all(got[i] == 0 for i, _ in odd) and audit_recall(df, found, 50) >= 0.9
    assert similar_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rows = [(i, [1.0, 0.1 * (i % 2)]) for i in range(6)] + [(10, [1.0, 2.0, 3.0]), (11, [2.0, 4.0, 6.0]), (12, [3.0, -2.0, 1.0]), (13, [1.0])]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {**{i: (5, 0) for i in range(6)}, 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}


def test_similar_vectors_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr("hubflow.llm.similar_vectors.SHARD", 20)
    draw = np.random.default_rng(9)
    one, aside = draw.normal(size=(2, 500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    pairs = np.concatenate([one, 0.91 * one + np.sqrt(1 - 0.91 ** 2) * aside])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>")
    found = similar_vectors(df).cache()
    links = found.agg(F.sum("n_links"), F.max("n_links")).first()
    assert links[0] >= 0.99 * len(pairs) and links[1] == 1
    assert audit_recall(df, found) >= 0.95


def test_exploded_signatures_are_not_broadcast(spark, scratch_dir, capsys):
    path = f"{scratch_dir}/classes"
    spark.createDataFrame([(n, 9, [1] * 32) for n in range(3)], "cid long, n_shingles long, signature array<int>").write.parquet(path)
    posts = near_duplicates.signature_posts(spark.read.parquet(path))
    posts.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert posts.count() == 3 * (32 - near_duplicates.MATCHES + 1)
