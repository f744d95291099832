"""Prefix tries, token alignment and personal data against brute force. All texts,
turns and identifiers are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import alignment, html, ngram_join, passages, prefix_trie, private

TURNS = "conv_id long, turn long, role string, text string, code string"


def conversations() -> list[tuple]:
    """Branches, copies, a chain of starts, a null turn, ties, a repeated row, and an unknown conversation."""
    draw = random.Random(3)
    rows = [(c, t, "user" if t % 2 == 0 else "bot", f"turn  {draw.randrange(2 if t else 1)} of {t}\n", "x") for c in range(60) for t in range(c % 7)]
    rows += [(100, t, None, None if t % 3 else "", None) for t in range(40)] + [(101, t, "", "", None) for t in range(25)]
    return rows + [rows[5], (7, None, "user", "first of all", "x"), (None, 0, "user", "nobody's", "x"), (8, 1, "user", "tie", "x"), (8, 1, "bot", "tie", "x")]


@pytest.mark.parametrize("shard_turns", [0, 60, 1 << 20])
def test_prefix_nodes_match_brute_force(spark, shard_turns):
    turns = prefix_trie.coded_turns(spark.createDataFrame(conversations(), TURNS)).union(
        spark.createDataFrame([(500, None, None, None)], "conv_id long, turn long, code long, words long"))
    paths = defaultdict(list)
    for row in turns.where("conv_id is not null").collect():
        paths[row.conv_id] += [((row.turn is not None, row.turn or 0, row.code), row.words)] if row.code is not None else []
    paths = {c: tuple((key[2], n) for key, n in sorted(found)) for c, found in paths.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[paths[c][:depth]].append(c)
            if depth:
                children[paths[c][:depth - 1]].add(paths[c][:depth])
    leaves, saved, expected = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (node[-1][1] if node else 0) + sum(saved[child] for child in children[node])
        ends = ",".join(str(c) for c in members[node] if paths[c] == node)
        expected.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node],
                         saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    assert members[()][-1] == 500
    found = prefix_trie.prefix_nodes(turns, shard_turns).drop("node", "parent").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_nodes(prefix_trie.coded_turns(spark.createDataFrame([], TURNS))).count() == 0


def test_double_array_gives_every_path_its_own_nodes():
    import numpy as np

    draw = random.Random(5)
    paths = sorted({tuple(draw.randrange(9) for _ in range(draw.randrange(12))) for _ in range(3000)})
    trie = prefix_trie.Trie([np.array(path, np.int64) for path in paths])
    seen = {}
    for level, (on, nodes) in enumerate(trie.walk()):
        for k, node in zip(on.tolist(), nodes.tolist()):
            assert seen.setdefault(node, paths[k][:level]) == paths[k][:level]
    assert len(seen) == len({path[:n] for path in paths for n in range(len(path) + 1)})


def aligned_by_scan(text: str | None, first, second) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, b = first.library.encode(" " + text, add_special_tokens=False).ids, second.library.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(t.pieces[k] for k in ids) != whole for t, ids in ((first, a), (second, b))):
        return []
    found, left, right, reach = [], [], [], [0, 0]
    while a or b:
        side = int(reach[0] > reach[1] or not a)
        token = (b if side else a).pop(0)
        (right if side else left).append(token)
        reach[side] += len((second if side else first).pieces[token])
        if reach[0] == reach[1]:
            found.append((left, right))
            left, right = [], []
    return found


@pytest.mark.parametrize("known_pairs", [5, 1 << 20])
def test_alignment_matches_a_scan(spark, known_pairs):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ["Counting tokens, twice over.", "  two  spaces ", "", None, "unmöglich größer 東京 🦜", "<|endoftext|> is plain text here", "a▁b", "=" * 500, " " * 3000,
             "tokens tokens counting", "Counting tokens, twice over.", "line\n\nline\tline</s>"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "over tokens")], "doc_id long, text string").repartition(2)
    first, second = map(alignment.tokenizer, paths)
    groups = {doc_id: aligned_by_scan(text, first, second) for doc_id, text in [*enumerate(texts), (None, "over tokens")]}
    links = {doc_id: Counter((x, y) for a, b in found for x in a for y in b) for doc_id, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = {x: max(n for (other, _), n in counts.items() if other == x) for x, _ in counts}
    expected = []
    for doc_id, found in groups.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        expected.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[doc_id].values()),
                         sum(n for pair, n in links[doc_id].items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in links[doc_id].items()),
                         hashlib.sha256(text.encode()).hexdigest() if found else ""))
    per_text, pairs = alignment.align(docs, *paths, known_pairs=known_pairs)
    assert sorted(map(tuple, per_text.collect()), key=repr) == sorted(expected, key=repr)
    assert {(row.a, row.b): row.docs for row in pairs.collect()} == counts
    assert alignment.align(docs.limit(0), *paths)[0].count() == 0


MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def test_seeds_equal_the_plain_patterns():
    draw = random.Random(4)
    parts = ["a", "b@", "@", ".", "-", "%", " ", "1", "23", "255", "0300", "4111111111111111", "+49", "(", "é", "x.y", "+"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        assert private.seeds(text) == [
            [m.span() for m in MAIL.finditer(text)], [m.span() for m in ADDRESS.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))],
            [m.span() for m in CARD.finditer(text) if private.is_card(m[0])], [m.span() for m in PHONE.finditer(text) if private.is_phone(m[0])]]


def test_context_finds_unseen_identifiers(spark):
    """Known phone numbers make "phone me:" a pattern, which finds numbers without a country
    code; these make "ring under" a pattern. Numbers of pages stay."""
    rows = [f"Any time, please phone me: +49 151 {2345670 + k} and thanks" for k in range(12)]
    rows += [f"Late today? phone me: 0151/99{k}88 soon" for k in range(6)] + [f"or ring under 0151/99{k}88 then" for k in range(6)] + ["or ring under 0170/55501 now"]
    clean = [f"see the page number 77{k}11 for more" for k in range(10)]
    odd = [None, "", "write to some.one@mail.example now", "4111 1111 1111 1111"]
    docs = spark.createDataFrame([*enumerate(rows + clean + odd), (3, rows[3]), (None, rows[0])], "doc_id long, text string").repartition(2)
    found = private.personal_data(docs).collect()
    assert len(found) == len(rows + clean + odd) + 2
    for row in found:
        text = rows[0] if row.doc_id is None else (rows + clean + odd)[row.doc_id]
        values = [text[int(start):int(end)] for kind, start, end in (span.split(":") for span in row.spans.split(",") if span)]
        known = [text[start:end] for spans in private.seeds(text or "") for start, end in spans]
        unseen = re.findall(r"01[57][0-9]/[0-9]+", text or "")
        assert values == known + unseen, text
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(known)
        assert row.base_sha256 == hashlib.sha256(",".join(span for span in row.spans.split(",") if "context" not in span).encode()).hexdigest()
    assert private.personal_data(docs.limit(0)).count() == 0


def test_frequent_passages_come_from_the_automaton(spark):
    """Whatever share of the repeated windows the automaton holds, the same words go."""
    draw = random.Random(8)
    shared = [" ".join(f"w{draw.randrange(50)}" for _ in range(30)) for _ in range(4)]
    rows = [(k, f"{' '.join(f'u{draw.randrange(90)}' for _ in range(15))} {shared[k % 4]} {shared[draw.randrange(4)]}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none, some, all_of_them = (sorted(map(tuple, passages.without_repeats(docs, most).collect())) for most in (0, 30, 4096))
    assert none == some == all_of_them
    assert sum(row[2] for row in none) > 1000


WORDS = "plain words of the article " * 8


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><h1>Start</h1><p>{}</p></article></div>",
    "<form id='whole-page'><div><h1>Start</h1><p>{}</p></div></form>",
    "<article><header class='entry-header'><h1>Start</h1></header><p>{}</article>",
    "<article><p class='share-price'>Start</p><p>{}</article>",
    "<nav><ul><li><a href='/'>Home</a><li><a href='/a'>More</a></ul></nav><article><ul><li>Start<li>{}</ul></article><footer>gone</footer>",
    "<article><h1>Start</h1><p>{}</article><section class='comments'><article class='comment'>gone gone gone gone gone</article></section>",
])
def test_wrappers_and_titles_keep_the_article(page):
    assert html.main_text(page.format(WORDS), html.train()) == f"Start {WORDS.strip()}"


def test_pages_without_text(spark):
    schema = "page_id long, url string, html string"
    rows = spark.createDataFrame([(1, None, None), (None, "u", ""), (1, None, None)], schema)
    assert [tuple(row) for row in html.extract(rows).orderBy("page_id").collect()] == [(None, "u", "", 0), (1, None, "", 0), (1, None, "", 0)]
    assert html.extract(rows.limit(0)).count() == 0


def test_any_column_survives_near_duplicates(spark):
    rows = [(1, "some words that are here twice", 5, "a", 2), (2, "some words that are here twice", 6, "b", 3), (3, None, 7, "c", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id long, kept_text string, hash long")
    assert sorted(map(tuple, ngram_join.one_of_each(docs).collect())) == [rows[0], rows[2]]


def test_shared_cuts_search_short_intervals_in_one_step(monkeypatch):
    rng = np.random.default_rng(5)
    steps = []
    search = np.searchsorted
    monkeypatch.setattr(alignment.np, "searchsorted", lambda *given: steps.append(1) or search(*given))
    for size in (1, 64, 65, 5000):
        ends_a, ends_b = (np.append(np.sort(rng.choice(3 * size, size - 1, replace=False)), 3 * size) for _ in range(2))
        steps.clear()
        assert (alignment.shared_cuts(ends_a, ends_b) == np.isin(ends_a, ends_b)).all()
        assert size > 64 or len(steps) == 1
