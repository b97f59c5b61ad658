"""Repeated passages, shared beginnings and infilling against brute-force versions.

All texts, conversations and tables are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from clipstream.llm import conversation_trie, infilling, suffix_dedup

DOCS = "doc_id long, text string, doc string, found int, start int, form string, n int"
TURNS = "conv_id long, turn long, role string, text string, node string"


def documents(spark, rows):
    """Made-up documents with columns named as the operators name theirs inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", 3) for i, t in rows], DOCS)


def prose(rng, size):
    return "".join(rng.choices("abcdé \n", k=size))


def without_repeats(rows):
    """Removed runs and kept bytes of each document, from a set of all windows."""
    seen, found = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = [m.span() for m in re.finditer(b"\1+", gone)]
        found[doc] = (runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


def passages(rng, count):
    """Texts with copies, shared passages, periodic runs and odd values."""
    shared = [prose(rng, n) for n in (99, 100, 101, 180, 700)]
    rows = [None, "", "é" * 49, "é" * 50, "a" * 99, "a" * 100, "a" * 400, "ab" * 300, "\0" * 250, prose(rng, 30000)]
    while len(rows) < count:
        parts = [prose(rng, rng.randrange(120)) for _ in range(3)]
        rows.append(rng.choice(shared).join(parts) if rng.random() < 0.7 else parts[0])
    return list(enumerate(rows + rows[5:40]))


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 3000])
def test_repeated_bytes_go(spark, monkeypatch, bucket_bytes):
    """Also with buckets so small that most runs of equal passages cross them."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", bucket_bytes)
    rows = passages(random.Random(5), 150)
    expected = without_repeats(rows)
    got = suffix_dedup.drop_repeats(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = [(r.start, r.stop) for r in row.removed]
        assert (spans, bytes(row.kept)) == expected[row.doc_id], row.doc_id
        assert row.n_bytes == len((rows[row.doc_id][1] or "").encode())


def test_rows_of_one_id_are_one_document(spark):
    rng = random.Random(6)
    text, other = prose(rng, 300), prose(rng, 150)
    rows = [(None, text), (1, text), (1, text), (2, other + "x"), (2, f"abc{other}"), (2, other + "x")]
    got = suffix_dedup.drop_repeats(documents(spark, rows)).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got)
    assert kept == sorted([(0, text), (1, ""), (1, ""), (2, other + "x"), (2, other + "x"), (2, "abc")])


def test_no_documents(spark):
    empty = documents(spark, [])
    assert suffix_dedup.drop_repeats(empty).count() == 0
    assert infilling.rearrange(empty).count() == 0


def tree_by_hand(conversations):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            for above in range(depth + 1):
                below[turns[:above]].add(turns[:depth])
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in members}
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]),
            sum(not children[m] for m in below[n]),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m),
            ",".join(map(str, ends[n])),
        )
        for n in members
    )


def tree(conversations):
    nodes, ends = conversation_trie.prefix_tree(conversations)
    lists = defaultdict(list)
    for row in ends.orderBy("shard").collect():
        lists[bytes(row.node)] += row.ends
    digests = {bytes(r.node): r.ends_sha256 for r in conversation_trie.digest_ends(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for n, i in lists.items()}
    return sorted(
        (
            r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
            r.n_leaves, r.saved_bytes, ",".join(map(str, lists[bytes(r.node)])),
        )
        for r in nodes.collect()
    )


@pytest.mark.parametrize("shard", [7, 4096])
def test_tree_of_conversations(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    rng = random.Random(7)
    rows = []
    for conv in range(-5, 90):
        # A third of the made-up conversations are the same.
        turns = ["hi", "hello é"] if conv % 3 == 0 else rng.choices(["hi", "", None, "why?"], k=rng.randrange(1, 6))
        rows += [(conv, None if t == 0 else t, "user" if t % 2 else None, text, "x") for t, text in enumerate(turns)]
    rows += rows[:4] + [(None, 1, "user", "no conversation", "x")]
    rng.shuffle(rows)
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    by_hand = {c: [t[1:] for t in sorted(turns)] for c, turns in expected.items()}
    gathered = conversation_trie.gather_turns(spark.createDataFrame(rows, TURNS))
    assert tree(gathered) == tree_by_hand(by_hand)


def test_tree_with_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    rows = [(1, []), (2, [("user", "hi")]), (3, [])]
    assert tree(spark.createDataFrame(rows, schema)) == tree_by_hand(dict(rows))
    assert tree(spark.createDataFrame([], schema)) == []


def test_rank_index_is_exact_and_bounded():
    rng = random.Random(8)
    for sizes in ([], [1], [1] * 5000, [90000, 1, 1, 70000], [rng.choice([1, 40, 80, 3000]) for _ in range(4000)]):
        offsets = [0, *np.cumsum(np.array(sizes, int)).tolist()]
        index = infilling.RankIndex(offsets)
        ranks = np.arange(len(offsets))
        assert index.locate(ranks).tolist() == offsets
        assert abs(index.predict(ranks) - np.array(offsets)).max() <= infilling.MAX_ERROR + 1
    assert len(infilling.RankIndex([0, *range(5, 50000, 5)]).first) == 1


def test_infilling_round_trip(spark):
    rng = random.Random(9)
    texts = [None, "", "\n", "one line", "\n\n\n", "a\r\nb", "a mark <S> inside", "<P", "S>\n<", "é𝄞\n" * 3000]
    texts += [prose(rng, rng.randrange(400)) for _ in range(120)]
    rows = [*enumerate(texts), (None, "no id\nat all"), (20, texts[20])]
    table = infilling.rearrange(documents(spark, rows), percent=70)
    restored = infilling.restore(table["output"], table["form"]).alias("restored")
    got = table.select("*", restored).collect()
    assert sorted((r.doc_id or 0, r.restored) for r in got) == sorted((i or 0, t or "") for i, t in rows)
    forms = defaultdict(int)
    for row in got:
        text = row.restored
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        seed = "" if row.doc_id is None else row.doc_id
        drawn = hashlib.sha256(f"7:{seed}".encode()).hexdigest()
        one, other, rate, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        plain = not text or re.search("<P>|<S>|<M>", text) or rate % 100 >= 70
        form = "plain" if plain else "spm" if order % 100 < 50 else "psm"
        low, high = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        output = {
            "plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        }[form]
        counts = (None, None) if plain else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(lines), form, *counts, output)
        forms[form] += 1
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 10
