"""Duplicate documents, near copies and repeated lines, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordermart.llm import exact_dedup, line_dedup, passages, simhash, texts
from ordermart.operators import components

WORDS = [a + b for a in "abcdefghij" for b in ("an", "or", "ti", "en", "sch")]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def simple_fingerprint(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_search(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def near_copies() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n ", "One", "one", "two words", "a b  c\x1cd E"]
    for _ in range(12):
        base = prose(rng, 400)
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            base = [*base]
            base[rng.randrange(400)] = "changed"
            texts.append(" ".join(base))
    texts += texts[8:12] + ["word " * 40_000]
    return texts


def test_fingerprints_and_groups_match_brute_force(documents):
    texts = near_copies()
    rows = {r["doc_id"]: r for r in simhash.fingerprint_report(documents(texts)).collect()}
    prints = {i: simple_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = groups_by_search(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_close_fingerprints_in_small_tiles_lose_no_link(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:60] for _ in range(3)}
    values |= {0, 2**64 - 1, 1, 7, 15, 2**64 - 2}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_fingerprints(df, 3, tile_size=5).collect()
    found = {(min(a, b), max(a, b)) for a, b in links}
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(bits(a, b) <= 3 * len(signed) for a, b in found)
    expected = groups_by_search(signed, lambda a, b: bits(a, b) <= 3)
    assert groups_by_search(signed, lambda a, b: (a, b) in found) == expected


def test_tile_links_are_few_in_a_dense_group():
    values = np.array([(1 << a) | (1 << b) for a in range(64) for b in range(a)], dtype=np.uint64)
    a, b = simhash.tile_links(values, values, 3)
    assert len(a) < 2 * len(values)


def test_one_of_each_group_stays(documents):
    texts = near_copies()
    df = documents(texts + [(3, "One"), (None, "One"), (None, "quite another text without an id")])
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    rows = kept.collect()
    prints = {i: simple_fingerprint(t) for i, t in enumerate(texts)}
    expected = set(groups_by_search(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3).values())
    assert Counter(r["doc_id"] for r in rows) == Counter([*expected, None])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3), (8, None)]
    rows = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert dict(rows) == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 60)]}
    assert len(rows) == 102


def test_empty_tables(documents):
    empty = documents(["x"]).limit(0)
    assert simhash.fingerprint_report(empty).collect() == []
    assert simhash.keep_one_per_group(empty).collect() == []
    assert exact_dedup.duplicate_groups(empty).collect() == []
    assert line_dedup.drop_boilerplate_lines(empty).collect() == []


@pytest.mark.parametrize("bound, frequent", [(texts.BROADCAST_BYTES, exact_dedup.FREQUENT_TEXTS), (0, 20), (0, 1)])
def test_equal_texts_keep_the_largest_id(documents, monkeypatch, bound, frequent):
    monkeypatch.setattr(texts, "BROADCAST_BYTES", bound)
    monkeypatch.setattr(exact_dedup, "FREQUENT_TEXTS", frequent)  # all, one and none of the texts
    rng = random.Random(1)
    given = [None, "", "hot"] + ["hot"] * 50 + [f"t{rng.randrange(300)}" for _ in range(500)] + ["Hot", "hot "]
    rows = exact_dedup.duplicate_groups(documents(given)).collect()
    same = defaultdict(list)
    for i, t in enumerate(given):
        same[t or ""].append(i)
    assert len(rows) == len(given)
    for r in rows:
        ids = same[given[r["doc_id"]] or ""]
        digest = hashlib.sha256((given[r["doc_id"]] or "").encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], max(ids), len(ids), r["doc_id"] == max(ids), digest)


def test_repeated_rows_keep_one(documents):
    rows = exact_dedup.duplicate_groups(documents([(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y")])).collect()
    assert Counter((r["text_sha256"], r["kept"]) for r in rows if r["kept"]).total() == 2
    assert {r["keep_id"] for r in rows} == {1, None}


def test_boilerplate_is_relative_to_the_site(spark, documents):
    menu, notice = "Home | About", "All  rights"
    big = [f"{menu}\nstory {i}\n\n{notice if i < 8 else ''}\r\nlast {i}" for i in range(60)]
    copied = ["copied line\nsame page"] * 30
    rows = [*((i, t) for i, t in enumerate(big + copied))]
    a, b = documents(rows, "a"), documents([(1000 + i, f"{menu}\nonly {i}") for i in range(4)] + [(2000, None)], None)
    out = line_dedup.drop_boilerplate_lines(a.unionByName(b), max_ratio=0.2)
    assert out.columns == a.columns
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert len(texts) == 95
    assert texts[0] == "story 0\n\nAll  rights\r\nlast 0" and texts[59] == "story 59\n\n\r\nlast 59"
    assert texts[70] == "copied line\nsame page"
    assert texts[1001] == "only 1" and texts[2000] is None


def test_small_sites_lose_their_footer_alone(documents):
    pages = [f"story {i}\nmore of {i}\nAll rights reserved" for i in range(3)]
    small, single = documents(pages, "small"), documents([(10, "one page\nAll rights reserved")], "single")
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(small.unionByName(single)).collect()}
    assert texts == {i: f"story {i}\nmore of {i}" for i in range(3)} | {10: "one page\nAll rights reserved"}


def test_web_pages_as_lines(spark):
    html = "<html><!-- a\n b --><script>x<1</script><nav><ul><li><a href='/'>Home</a></li></ul></nav><p>One\n<b>two</b></p></html>"
    rows = [(i, f"http://u@Site.example:80/{i}", html + f"<p>own {i}</p>") for i in range(10)] + [(99, None, None), (98, "x", "")]
    out = line_dedup.clean_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r["page_id"]: tuple(r)[1:] for r in out.collect()}
    assert found[3] == ("site.example", "own 3", 2)
    assert found[99] == (None, None, 0) and found[98] == (None, "", 0)


def simple_removal(given: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    starts = Counter(t[i : i + length] for t in given for i in range(len(t) - length + 1))
    runs = []
    for t in given:
        covered = sorted({j for i in range(len(t) - length + 1) if starts[t[i : i + length]] > 1 for j in range(i, i + length)})
        runs.append([(a, b) for a, b in zip([c for c in covered if c - 1 not in set(covered)], [c + 1 for c in covered if c + 1 not in set(covered)])])
    return runs


@pytest.mark.parametrize("seed, length, segment", [(1, 400, 1 << 20), (2, 20, 64), (3, 8, 50), (4, 40, 97)])
def test_repeated_passages_match_brute_force(documents, monkeypatch, seed, length, segment):
    monkeypatch.setattr(passages, "_SEGMENT", segment)
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice(WORDS) + rng.choice("äé ") for _ in range(n))
    shared = [words(length // 3) for _ in range(4)]
    given = [None, "", "ab" * length, "ab" * length + "x", words(length)]
    for _ in range(25):
        piece = rng.choice(shared)
        cut = rng.randrange(len(piece) // 2)
        given.append(words(rng.randrange(length)) + piece[cut:] + words(rng.randrange(30)) + rng.choice(["", piece, shared[0][:-cut or None]]))
    given += [given[7], given[8]]
    out = passages.remove_repeated_passages(documents(given), ["doc_id"], length=length)
    rows = {r["doc_id"]: r for r in out.collect()}
    data = [(t or "").encode() for t in given]
    assert len(rows) == len(given)
    for i, runs in enumerate(simple_removal(data, length)):
        assert list(zip(rows[i]["run_starts"], rows[i]["run_ends"])) == runs, i
        kept = b"".join(data[i][a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data[i])]))
        assert (rows[i]["n_bytes"], bytes(rows[i]["rest"])) == (len(data[i]), kept)


def test_passages_beside_columns_of_clashing_names(documents):
    text = "x" * 30 + "shared passage of some length" * 2
    docs = documents([text + "1", text + "2", "other"])
    for name in ("starts", "ends", "key", "run_starts", "removed", "rank"):
        docs = docs.withColumn(name, F.lit("own"))
    keep = ["doc_id", "starts", "ends", "key"]
    rows = passages.remove_repeated_passages(docs, keep, length=40).collect()
    assert {(r["doc_id"], bytes(r["rest"]), r["starts"], r["ends"], r["key"]) for r in rows} == {
        (0, b"1", "own", "own", "own"), (1, b"2", "own", "own", "own"), (2, b"other", "own", "own", "own")}
