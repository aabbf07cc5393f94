"""De-duplication operators against brute force, on small rows that include odd ones."""

import random
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

import corpus_pipeline
from pedalytics.llm import buckets, components, line_dedup, simhash_dedup

DOCS = "doc_id long, text string, id string, row string, hash long"


def documents(spark, texts, schema=DOCS):
    """Documents with extra columns that are named like ones the operators use."""
    return spark.createDataFrame([(i, t, "x", None, 7) for i, t in texts], schema)


def grouped(ids, linked):
    """Smallest id reachable for every id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, 3), (3, 7), (None, 4)]
    found = {r.id: r.component_id for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 40 for i in range(40, 61)} | {i: 100 for i in range(100, 130)} | {3: 3, 7: 3}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_large_bucket_meets_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "bucket long, n long")
    seen = defaultdict(int)
    for _, own in buckets.bucket_blocks(rows, "n", 8).toPandas().groupby(["bucket", "low", "high"]):
        cells = list(own.itertuples())
        for i, a in enumerate(cells):
            for b in cells[i + 1 :]:
                seen[tuple(sorted((a.n, b.n)))] += a.low == a.high or a.block != b.block
    assert set(seen.values()) <= {0, 1} and sum(seen.values()) == 50 * 49 // 2


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts():
    random.seed(3)
    base = [f"wörd{random.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n ", "Ab", "AB", "a b", *[" ".join(base)] * 3]
    for k in range(60):
        copy = list(base)
        copy[random.randrange(300)] = f"new{k}"
        texts.append(" ".join(copy))
    return list(enumerate(texts + [" ".join(random.choices("abcdefghij", k=20)) for _ in range(40)]))


def test_simhash_groups_match_all_pairs(spark):
    texts = near_texts()
    prints = {i: simhash(t) for i, t in texts}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    found = simhash_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == grouped(prints, linked)


def test_simhash_links_survive_small_blocks(spark):
    random.seed(5)
    values = {1 << k for k in range(0, 64, 2)} | {random.getrandbits(63) for _ in range(50)}
    ids = dict(enumerate(sorted(values)))
    prints = spark.createDataFrame(list(ids.items()), "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash_dedup.fingerprint_links(prints, block_rows=5).collect()]
    linked = [(a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= 3]
    assert grouped(ids, links) == grouped(ids, linked)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(4, "same text here now"), (2, "same text here now"), (2, "same text here now"), (None, "same text here now"), (9, "other words stand here")])
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.id, r.hash) for r in kept.collect()) == [(0, "x", 7), (2, "x", 7), (9, "x", 7)]
    assert simhash_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def without_repeats(texts, min_units=8):
    """Line removal by comparing every line with all earlier ones."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        longer, shorter = (a, b) if len(a) > len(b) else (b, a)
        return len(longer) - len(shorter) == 1 and any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))

    earlier, left = [], {}
    for doc, text in sorted(texts):
        lines = []
        for line in text.split("\n"):
            words = line.split(" ")
            kind, units = ("words", words) if len(words) >= min_units else ("characters", list(line))
            alike = [e for k, e in earlier if k == kind and (near(units, e) if min(len(units), len(e)) >= min_units else units == e)]
            if not line.strip() or not alike:
                lines.append(line)
            earlier.append((kind, units))
        left[doc] = "\n".join(lines)
    return left


def test_repeated_lines_match_all_pairs(spark):
    random.seed(1)
    base = [[random.choice("abcdefgh") * 2 for _ in range(n)] for n in (7, 8, 8, 9, 15, 16, 40)]
    texts = []
    for doc in range(60):
        lines = []
        for words in random.choices(base, k=3):
            words = list(words)
            for _ in range(random.choice([0, 1, 1, 2])):
                at = random.randrange(len(words))
                words[at : at + random.choice([0, 1])] = random.choice([[], ["new"], [f"w{doc}"]])
            lines.append(" ".join(words))
        short = "".join(random.choices("xy漢", k=random.choice([6, 7, 8, 9])))
        texts.append((doc, "\n".join([*lines, "", "short line", short, f"short list {doc % 7}"])))
    cleaned = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert cleaned.columns == ["doc_id", "text", "id", "row", "hash"]
    assert {r.doc_id: r.text for r in cleaned.collect()} == without_repeats(texts)


def test_lines_without_words_count_characters(spark):
    texts = [(1, "All rights reserved.\n\n版权所有，保留一切权利。\n \u3000\nPage 1"), (2, "All rights reserved!\n\nAll rights deserved!\n版权所有，保留所有权利。\n版权所有，保留一切权力。\n \u3000\nPage 2\nPage 1")]
    cleaned = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: texts[0][1], 2: "\n版权所有，保留所有权利。\n \u3000\nPage 2"}


def test_a_text_of_very_many_lines_finishes(spark):
    text = "\n".join(f"{xxhash.xxh64_hexdigest(str(i))} {i}" for i in range(200_000))
    start = time.monotonic()
    assert [r.text for r in line_dedup.drop_repeated_lines(documents(spark, [(1, text), (2, text + "\nNew line here")])).orderBy("doc_id").select("text").collect()][1:] == ["New line here"]
    assert time.monotonic() - start < 60


def test_line_dedup_of_odd_rows(spark):
    line = "one two three four five six seven eight"
    long = " ".join(f"w{i}" for i in range(20_000))
    texts = [(1, line), (1, line), (2, line), (3, None), (4, ""), (None, line), (5, long), (6, long.replace("w777 ", "x "))]
    cleaned = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert sorted(cleaned.collect(), key=str) == sorted(documents(spark, [(1, line), (1, line), (2, ""), (3, None), (4, ""), (None, line), (5, long), (6, "")]).collect(), key=str)
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_copies_leave_no_fragments(spark):
    """Copies with short and long lines, through line removal and then document removal."""
    texts = {i: f"Title {i}\n\n" + " ".join(f"w{i}x{k}" for k in range(12)) + f"\nPart {i}\nAll rights reserved {i * 1111}." for i in range(4)}
    docs = documents(spark, [*texts.items(), *((10 * n + i, t) for n in (1, 2) for i, t in texts.items())])
    lines = corpus_pipeline.without_repeated_lines(spark, docs, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_near_duplicates(spark, lines, "").collect()}
    assert left == texts
