"""The training-data operators against brute force, exact libraries and planted cases on made-up texts."""

from __future__ import annotations

import base64
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import RANKS, SPLIT_PATTERN, decode_documents, encode_documents
from wardflow.llm.decontamination import best_match, find_benchmark_items
from wardflow.llm.fingerprints import SLOTS, fingerprint_documents, fingerprints, group_fingerprints, likeness
from wardflow.llm.line_dedup import edits_within, link_lines, remove_repeated_lines
from wardflow.llm.near_duplicates import near_duplicate_groups
from wardflow.llm.personal_data import find_personal_data
from wardflow.llm.resharding import min_cost_flow, plan_blocks, reshard
from wardflow.llm.token_files import pack, unpack
from wardflow.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from wardflow.llm.url_rules import judge_urls
from wardflow.session import scratch_folder

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sha") for b in ("lo", "nde", "ri", "sto", "va", "m", "ng")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def least_ids(n: int, links) -> list[int]:
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_match_all_pairs(texts):
    rng, rows = random.Random(1), []
    for _ in range(12):
        base = prose(rng, rng.randint(3, 90)).split()
        for _ in range(5):
            copy = [rng.choice(WORDS) if rng.random() < 0.02 else w for w in base]
            rows.append(rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows += [rows[0], "two words", "TWO words", "", None]
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_duplicate_groups(texts(rows), words=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == least_ids(len(rows), links)
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)


def test_maximal_segments_hold_the_best_one():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 9)
        scores, gaps = [rng.randint(1, 9) for _ in range(n)], [-rng.randint(0, 9) for _ in range(n)]
        sums = [sum(scores[a : b + 1]) + sum(gaps[a + 1 : b + 1]) for a in range(n) for b in range(a, n)]
        found = maximal_segments(scores, gaps)
        assert max(score for _, _, score in found) == max(sums)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_toxic_words_are_learned_and_located(texts):
    rng = random.Random(3)
    rows = [prose(rng, 60) + (" you vile grubnak, vile " if i % 5 == 0 else " ") + prose(rng, 20) for i in range(300)]
    docs = texts(rows)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found)
    first = next(r for r in found if r.doc_id == 200)
    passage = rows[200].encode()[first.passages[0].start : first.passages[0].end].decode()
    assert "grubnak" in passage


def test_words_that_begin_like_toxic_ones_are_clean(texts):
    # The sentences are made up for the test.
    rng = random.Random(12)
    insults = " pathetic worthless idiot, идиотский 你是笨蛋吗 "
    rows = [prose(rng, 60) + (insults if i % 5 == 0 else " path worth идиома 你是学生吗 ") + prose(rng, 20) for i in range(300)]
    rows += [prose(rng, 60) + tail for tail in (" path worth idiom идиома 学生", " idiots, idiots, worthlessness", " 他们都是笨蛋 идиотский")]
    docs = texts(rows)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 300").orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in found] == [False, True, True]
    assert not found[0].passages


def test_best_match_is_the_least_distance_to_any_part():
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 7), rng.randint(0, 12)))
        parts = [text[a:b] for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
        assert best_match(item, text)[0] == min(edit_distance(item, part) for part in parts)


def test_benchmark_items_are_found_also_edited(texts, spark):
    rng = random.Random(5)
    items = [prose(rng, 25) for _ in range(20)]
    edited = [item[:40] + "X" + item[45:90] + item[91:] for item in items]
    rows = [prose(rng, 150) + " " + (edited[i // 2] if i % 2 else "") + " " + prose(rng, 50) for i in range(40)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(texts(rows), table).collect()}
    assert found == {(i, i // 2) for i in range(1, 40, 2)}


def test_short_benchmark_items_are_found_verbatim(texts, spark):
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "name a prime"), (3, "水的沸点是多少"), (4, " ")], "item_id bigint, text string")
    rows = ["Q: “What is 2+2?”", "rename a prime, name a primer", "name a prime", "请问水的沸点是多少呢", "What is 2+3?", "", None]
    found = find_benchmark_items(texts(rows), items).orderBy("doc_id").collect()
    ends = [len("Q: “What is 2+2?".encode()), 12, len("请问水的沸点是多少".encode())]
    assert [tuple(r) for r in found] == [(0, 1, ends[0], 0), (2, 2, ends[1], 0), (3, 3, ends[2], 0)]


def test_edits_within_matches_the_distance_table():
    rng = random.Random(6)
    for _ in range(3000):
        a = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9)))
        b = bytes(x for x in a if rng.random() > 0.1) + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 2)))
        most = rng.randint(0, 3)
        assert edits_within(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), most) == (edit_distance(a, b) <= most)


def test_segments_find_every_close_pair_of_lines():
    rng, lines = random.Random(7), set()
    for _ in range(25):
        base = prose(rng, 9)
        for _ in range(4):
            k = rng.randrange(len(base))
            lines.add((base[:k] + rng.choice(["", "z", "zz", "zzz"]) + base[k + rng.randint(0, 1) :]).encode())
    lines = sorted(lines)
    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if abs(len(lines[a]) - len(lines[b])) < 3 and edit_distance(lines[a], lines[b]) <= 2]
    assert link_lines(lines, 2).tolist() == least_ids(len(lines), links)


def test_repeated_lines_stay_where_they_first_occur(texts):
    line = "this line of made-up text is long enough to be compared by edits"
    rows = [f"first\n{line}\nlast", f"{line.replace('made', 'mads')}\nfirst\n\nown words of the second document", line, "first", None]
    found = remove_repeated_lines(texts(rows)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0], "first\n\nown words of the second document", "", "first", None]
    assert [r.n_removed for r in found] == [0, 1, 1, 0, 0]


def test_short_lines_may_differ_by_one_edit(texts):
    rows = ["a short line, of made-up text", "a short line of made-up text", "a short line of mode-ip text", "a short lime, of made-up text\nend"]
    found = remove_repeated_lines(texts(rows)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0], "", rows[2], "end"]


def test_segments_find_every_close_pair_of_short_and_long_lines():
    rng, lines = random.Random(15), set()
    for _ in range(60):
        base = prose(rng, 12)[: rng.randint(22, 44)]
        for _ in range(4):
            k = rng.randrange(len(base))
            lines.add((base[:k] + rng.choice(["", "z", "zz"]) + base[k + rng.randint(0, 1) :]).encode())
    lines = sorted(lines)
    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if abs(len(lines[a]) - len(lines[b])) < 3 and edit_distance(lines[a], lines[b]) <= (1 if min(len(lines[a]), len(lines[b])) < 40 else 2)]
    assert link_lines(lines, 2, 1).tolist() == least_ids(len(lines), links)


def test_url_rules_match_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("b.a.com", "/", "block"), ("net", "/e", "block")]
    hosts = ["a.com", "www.a.com", "x.www.a.com", "b.a.com", "ba.com", "COM", "c.net", "net", "org", "com.", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/e", "/en", "/es/#x", "?/en/")] + [None, "a.com/en/", "://"]

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id")
    assert [tuple(r)[1:] for r in found.collect()] == [judge(u) for u in urls]
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("rule is not null").count() == 0


def test_flow_moves_no_more_than_it_must():
    flow = min_cost_flow([10, 2, 6], [6, 6, 6], [[int(i != j) for j in range(3)] for i in range(3)])
    assert flow == [[6, 4, 0], [0, 2, 0], [0, 0, 6]]
    assert min_cost_flow([5, 5], [5, 5], [[1, 2], [1, 9]]) == [[0, 5], [5, 0]]  # a later supply takes back the cheap place
    blocks = {(i, b, 0): 1 + b % 7 for i in range(3) for b in range(100 * (i + 1))}
    goes = plan_blocks(blocks, 3, 4)
    sizes = [sum(size for key, size in blocks.items() if goes[key] == j) for j in range(4)]
    assert max(sizes) - min(sizes) <= 3


def test_resharding_keeps_all_texts_in_even_shards(spark, texts):
    rng = random.Random(8)
    rows = [prose(rng, rng.randint(1, 40)) for _ in range(400)] + ["one text many times"] * 200 + [None]
    found = reshard(texts(rows), F.col("doc_id") % 3, 3, 5, scratch_folder(spark, "test_shards")).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(rows))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in found if r.shard == j) for j in range(5)]
    assert max(sizes) - min(sizes) <= 0.05 * max(sizes)
    for j in range(5):
        own = sorted(r.slot for r in found if r.shard == j)
        assert own == list(range(len(own)))


def test_byte_bpe_equals_the_reference_encoder(texts):
    rng, signs = random.Random(9), "ab \n\t'sréß漢1²…  LL'll<|endoftext|>\x00\x1c\x85​　"
    rows = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [prose(rng, 300), "a" * 3000, None]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode_documents(encode_documents(texts(rows))).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [known.encode_ordinary(text or "") for text in rows]
    assert [bytes(r.decoded).decode() for r in found] == [text or "" for text in rows]


@pytest.mark.parametrize("top", [3, 300, 70_000, 20_000_000])
def test_packed_ids_come_back(top):
    rng = np.random.default_rng(top)
    ids = np.concatenate((rng.integers(0, top, 1000), np.arange(min(top, 70_000)))).astype(np.int32)
    sizes = np.array([0, 400, len(ids) - 400])
    block = pack(np.array([5, 6, 7]), sizes, ids) + b"\n"
    for doc_ids, found_sizes, found in unpack(block * 2):
        assert doc_ids.tolist() == [5, 6, 7] and found_sizes.tolist() == sizes.tolist() and found.tolist() == ids.tolist()


def test_personal_data_and_credentials_are_found(texts):
    # All addresses, numbers and keys are made up for the test.
    rows = [
        "é mail a.b@c.example.com, or x@y and _@z.org_q@r.net",
        "at 10.0.0.255 not 10.0.0.256 nor 1.2.3; 01.2.3.4.5.6.7.8",
        "card 4111 1111-1111 1111 and 4111111111111112 call +1 (555) 010-9999 or +12",
        'set password=9f8a7b6c5d4e3f2a1b and token = "0123abcd4567ef890123abcd4567ef89" now',
        "9" * 20_000 + "a" * 20_000,
        None,
    ]
    found = find_personal_data(texts(rows)).orderBy("doc_id").collect()
    assert all(rows[r.doc_id][s.start : s.end] == s.hit for r in found for s in [*r.base, *r.added])
    assert [[s.hit for s in r.base] for r in found] == [
        ["a.b@c.example.com", "_@z.org", "_q@r.net"],
        ["10.0.0.255", "01.2.3.4", "5.6.7.8"],
        ["4111 1111-1111 1111", "+1 (555) 010-9999"],
        [],
        [],
        [],
    ]


def test_fingerprints_tell_how_much_is_the_same(texts):
    rng = random.Random(10)
    base, other = prose(rng, 2000), prose(rng, 2000)
    half = base[: len(base) // 2] + other[: len(base) // 2]
    rows = [base, base, base[:-50] + other[:50], half, other, None, ""]
    signed = fingerprint_documents(texts(rows))
    slots = [np.frombuffer(bytes.fromhex(r.fingerprint), np.uint8) for r in signed.orderBy("doc_id").collect()]
    likeness = [int((slots[0] == s).sum()) / SLOTS for s in slots]
    assert likeness[1] == 1 and likeness[2] > 0.9 and 0.35 < likeness[3] < 0.65 and likeness[4] < 0.1
    groups = group_fingerprints(signed).orderBy("doc_id").collect()
    assert [r.group_id for r in groups] == [0, 0, 0, 3, 4, 5, 6]


def test_an_insertion_leaves_the_rest_of_a_long_text_alike():
    rng = random.Random(13)
    rows = [prose(rng, 3500).encode() for _ in range(24)]
    rows += [row[:100] + prose(rng, 9).encode()[:25] + row[100:] for row in rows]
    found = fingerprints(np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)]))
    assert (likeness(found[:24], found[24:]) >= 0.8).mean() >= 0.5


def test_near_copies_are_grouped_by_the_edits_of_whole_texts(texts):
    rng = random.Random(14)
    rows = []
    for _ in range(40):
        base = prose(rng, 300)
        kept = len(base) * 83 // 100
        rows += [base, base[:kept] + prose(rng, 300)[: len(base) - kept]]
    docs = texts(rows)
    found = group_fingerprints(fingerprint_documents(docs), docs).orderBy("doc_id").collect()
    assert [r.group_id for r in found] == [i - i % 2 for i in range(80)]


def test_benchmark_items_of_equal_text_are_all_reported(texts, spark):
    rng = random.Random(21)
    long, short = prose(rng, 30), "what is a kolmi"
    items = [(3, long), (5, long), (5, long), (None, long), (8, short), (9, short)]
    docs = texts([prose(rng, 20) + f" {long} " + prose(rng, 5), f"He asked: {short}? Nobody knew."])
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 0), (0, 3), (0, 5), (1, 8), (1, 9)]


def test_credentials_are_found_whatever_else_a_text_holds(texts):
    # All credentials are made up for the test.
    rng = random.Random(22)
    rows = ["token: Abcdefgh_9", "token: Abcdefgh_9 a1b"]
    rows += [f"{prose(rng, 9)} token: {''.join(rng.choices('abcdefghXYZ0123456789', k=20))}" for _ in range(60)]
    found = find_personal_data(texts(rows + [prose(rng, 20) for _ in range(60)])).orderBy("doc_id").collect()
    assert [s.hit for s in found[0].added] == [s.hit for s in found[1].added if s.hit != "a1b"]
    assert all(r.added for r in found[2:62]) and not any(r.added for r in found[62:])
