"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

from basketry.llm import exact_dedup, line_dedup, simhash
from tests.oracle import assert_same, duck


def test_copies_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(exact_dedup.document_copies(spark, root), duck(root), exact_dedup.DOCUMENT_COPIES_SQL, key=["doc_id"])


def test_copies_of_odd_rows(odd_docs, no_docs):
    for bucket_keys in (1, 1 << 17):
        got = exact_dedup.exact_duplicates(odd_docs, bucket_keys).collect()
        want = {}
        rows = odd_docs.collect()
        for r in rows:
            want.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
        assert len(got) == len(rows)
        for r in got:
            group = next(g for body, g in want.items() if hashlib.sha256(body.encode()).hexdigest() == r.text_sha256)
            named = [x for x in group if x.doc_id is not None]
            keep = min(named, key=lambda x: (-len(x.text or ""), x.doc_id)).doc_id
            assert (r.keep_id, r.group_size) == (keep, len(group)) and (r.doc_id == keep or not r.kept)
        kept = [r.text_sha256 for r in got if r.kept]
        assert len(kept) == len(set(kept)) == len(want)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [2, 6, 7, 8, 9, 10, 11]


def plain_fingerprint(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    grams = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable over links, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in simhash.near_duplicates(odd_docs).collect():
        assert int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id], 3)
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_links_find_all_near_fingerprints(spark):
    rng = random.Random(3)
    bits = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1, 1 << 63]
    for x in prints[:30]:
        for _ in range(6):  # chains that drift away a few bits at a time
            x = bits(x, rng.choice([1, 2, 2, 3]))
            prints.append(x)
    by_id = dict(enumerate(sorted(set(prints))))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    for max_bits in (1, 2):
        frame = spark.createDataFrame([(signed(x),) for x in by_id.values()], "print long")
        links = simhash.near_links(frame, max_bits)
        tied = {r.node: r.root for r in simhash.components(links).collect()}
        groups = plain_groups(by_id, max_bits)
        members, got = {}, {}
        for i, x in by_id.items():
            members.setdefault(groups[i], set()).add(x)
            got.setdefault(tied.get(signed(x), signed(x)), set()).add(x)
        assert sorted(map(sorted, members.values())) == sorted(map(sorted, got.values()))


def test_repeated_passages_go_from_later_documents(spark, no_docs):
    # Made-up lines: long ones are passages by themselves, short ones only together.
    long_ = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(4)]
    short = [f"verse {k} of this little song" for k in range(8)]
    texts = {
        1: [*short, long_[0], "end one"],
        2: ["start two", long_[0], "mid two", *short, "end two"],  # both passages, in another order
        3: [short[0], "a line of its own", short[1]],  # short lines that are common by chance
        4: [long_[1], long_[1], "tail"],
        5: [long_[1], "other tail"],
    }
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()] + [(6, None), (None, long_[0])], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == ("\n".join(texts[1]), 0) and got[3] == ("\n".join(texts[3]), 0) and got[4] == ("\n".join(texts[4]), 0)
    assert got[2] == ("start two\nmid two\nend two", 9)
    assert got[5] == ("other tail", 1)
    assert got[6] == (None, 0) and got[None] == (long_[0], 0)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_no_long_line_is_left_in_two_documents(spark, sf001):
    seen = {}
    for r in line_dedup.documents_without_repeats(spark, sf001).orderBy("doc_id").collect():
        for line in set((r.text or "").split("\n")):
            if len(line.split()) >= line_dedup.LINE_WORDS:
                assert seen.setdefault(line, r.doc_id) == r.doc_id


def test_passages_of_lines_that_repeat(spark):
    # Made-up lines of ten words; all lines of the shared passage also stand alone earlier in the first document.
    a, b, c, x, y, z, end = (" ".join(f"{name}{i}" for i in range(10)) for name in "abcxyze")
    texts = {1: [a, x, b, y, c, z, a, b, c], 2: [a, b, c], 3: [end, a, b, c, a, b, c]}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(texts[1]), 0), 2: ("", 3), 3: (end, 6)}


def test_single_lines_go_from_later_documents(spark):
    # Made-up lines: a long and a short one in two documents, a banner in all, and a short one that many hold.
    long_, banner = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("l", 20), ("b", 9)))
    texts = {i: [f"own {i} one", banner, f"own {i} two", "see below", f"own {i} three"] for i in range(1, 5)}
    texts[2] += [long_, "rare words"]
    texts[4] = ["rare words", *texts[4], long_]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(docs).collect()}
    gone = {1: [], 2: [banner], 3: [banner], 4: [banner, long_, "rare words"]}
    assert got == {i: [line for line in t if line not in gone[i]] for i, t in texts.items()}


def test_one_row_stays_of_equal_texts_whatever_their_ids(spark):
    # Made-up rows: one delivered twice, copies without an id, and texts without any id.
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted((r.text, r.doc_id) for r in drop(docs).collect()) == [(texts[0], 1), (texts[1], None), (texts[2], 1)]


def test_line_dedup_keeps_columns_of_any_name(spark):
    line = "this made up line has more than eight words in it"
    docs = spark.createDataFrame([(1, line, 7, "a"), (2, f"own\n{line}", 8, "b")], "doc_id long, text string, gone int, _id string")
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, line, 7, "a", 0), (2, "own", 8, "b", 1)]
