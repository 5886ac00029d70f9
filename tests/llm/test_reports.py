"""The reports over stored tables: every column against a plain computation in Python."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re

import pytest

from hubflow.llm.decontamination import benchmark_overlap
from hubflow.llm.mixing import source_mix
from hubflow.llm.near_duplicates import near_duplicates
from hubflow.llm.personal_data import personal_data
from hubflow.llm.repeated_passages import repeated_passages
from hubflow.llm.secrets import secrets
from hubflow.llm.web_archives import web_archives

# Contact data, numbers and credentials made up for the test; some nearly match.
PIECES = ["mail a.b@c.de_x@y.org", "x@y", "é漢", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539-1488-0343-6468",
          "+1 (555) 010-9999", "+12 34", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "Password = 'hunter2hunter2'", "API-key: abcdefgh", "apiKey:short",
          'token": "AKIA' + "B7" * 9 + '"', "AKIA" + "C" * 11, "f0" * 16, "f0" * 15, "\n", "plain words"]
ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (20, "Rare words"), (3, None), (10, "..."), (4, "two three")]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(11)
    made = [" ".join(draw.choices(PIECES, k=draw.randint(1, 25))) for _ in range(80)]
    made += [made[0], made[1] + " end", made[2] + made[2], "say One two, three four five six seven eight nine TEN now", "rare words", None, "", " \t"]
    return {3 * i % 1009: text for i, text in enumerate(made)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 4}") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"http://x/{i}", t and t[:60]) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df, key: str = "doc_id") -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def digest(spans: list[str]) -> str:
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_report(spark, folder, texts):
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    rows = by_id(personal_data(spark, folder))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if test(m[0])]
                 for kind, (pattern, test) in kinds.items()}
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [len(spans) for spans in found.values()]
        everything = [span for spans in found.values() for span in spans]
        assert rows[i]["base_sha256"] == digest(everything)
        assert set(everything) <= set(rows[i]["spans"].split(","))


def test_secrets_report(spark, folder, texts):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    rows = by_id(secrets(spark, folder))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        found = sorted((m.start(), place, kind, m.end()) for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [sum(f[2] == kind for f in found) for kind in kinds]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        assert rows[i]["base_sha256"] == digest(spans)
        assert set(spans) <= {*rows[i]["spans"].split(",")}


def test_benchmark_report(spark, folder, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    rows = by_id(benchmark_overlap(spark, folder))
    assert rows.keys() == texts.keys() and sum(r["contaminated"] for r in rows.values()) >= 2
    for i, text in texts.items():
        words, hit, items = split(text), set(), set()
        for item, wanted in ((n, split(t)) for n, t in ITEMS):
            for window in (wanted[at:at + 10] for at in range(max(1, len(wanted) - 9)) if wanted):
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items.add(str(item))
        got = rows[i]
        assert (got["n_words"], got["n_hit"], got["n_items"], got["contaminated"]) == (len(words), len(hit), len(items), bool(hit))
        assert got["items_sha256"] == digest(sorted(items))


def test_near_duplicates_report(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[at:at + 2]) for at in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    rows = by_id(near_duplicates(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert len(set(group.values())) < len(group)


def test_repeated_passages_report(spark, folder, texts):
    rows, earlier = by_id(repeated_passages(spark, folder)), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + step for at, string in enumerate(strings) if string in earlier for step in range(50)}
        earlier.update(strings)
        kept = hashlib.sha256(bytes(b for at, b in enumerate(data) if at not in gone)).hexdigest()
        runs = sum(at - 1 not in gone for at in gone)
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"], rows[i]["kept_sha256"]) == (len(data), len(gone), runs, kept)


def test_archive_report(spark, folder, texts):
    payloads = {i: (t and t[:60] or "").encode() for i, t in texts.items()}
    last = {payload: max(i for i, p in payloads.items() if p == payload) for payload in payloads.values()}
    rows = by_id(web_archives(spark, folder), "page_id")
    for i, payload in payloads.items():
        original = last[payload] if last[payload] != i else None
        sha = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"], rows[i]["record_type"], rows[i]["refers_to"]) == (
            len(payload), sha, "revisit" if original is not None else "response", original)


def test_mix_report(spark, folder, texts):
    size = {i: len(re.findall(r"[^ \t-\r]+", t or "")) for i, t in texts.items()}
    source = {i: "~last" if i % 5 == 0 else f"s{i % 4}" for i in texts}
    words = collections.Counter()
    for i in texts:
        words[source[i]] += size[i]
    weight = {name: (5, 2, 1)[place % 3] for place, name in enumerate(sorted(words))}
    target, left = {}, dict(weight)
    while left:
        share = (1.5 * sum(words.values()) - sum(target.values())) / sum(left.values())
        full = [name for name in left if share * left[name] > 2 * words[name]]
        target.update({name: 2 * words[name] if full else share * left[name] for name in full or left})
        left = {name: w for name, w in left.items() if name not in target}
    rows = by_id(source_mix(spark, folder))
    taken = collections.Counter()
    for i, row in rows.items():
        taken[source[i]] += row["taken"]
        assert (row["size"], row["source_size"]) == (size[i], words[source[i]]) and 0 <= row["taken"] <= 2 * size[i]
        assert abs(row["target"] - target[source[i]]) < 1e-6
    assert rows.keys() == texts.keys() and all(abs(taken[name] - target[name]) <= max(size.values()) / 2 for name in words)
    assert by_id(source_mix(spark, folder)) == rows
