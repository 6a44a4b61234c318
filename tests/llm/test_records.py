"""Manifest, URL rules and conversation repair against brute-force versions on small odd rows."""

from __future__ import annotations

import hashlib
import heapq
import os
import re

import pytest

from foldwise.llm import manifest, turns, urls


def joined(digests) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for row in levels[:-1]:
        first = at - at % 8
        out.append((row[first:at], row[at + 1:first + 8]))
        at //= 8
    return out


@pytest.mark.parametrize("groups", [1, 3])
def test_proofs_equal_a_tree_built_at_once(spark, groups):
    names = [None, "de", "éa"]
    rows = [(i, names[i % groups] if i < 1_300 else "one", f"Text {i}" if i % 7 else None, 5, 1)
            for i in range(1_301)]
    rows = rows[::-1] if groups > 1 else rows[:1_300]
    # The received copy differs in every fifth row; the last columns clash with names used inside.
    table = [(*r, "changed" if r[0] % 5 == 0 else r[2]) for r in rows]
    docs = spark.createDataFrame(table, "doc_id long, lang string, text string, place int, size int, got string")
    got = {r.id: r for r in manifest.prove_rows(docs, ("doc_id", "text"), received={"text": "got"}).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    members: dict = {}
    for r in sorted(rows):
        members.setdefault(r[1], []).append(r)
    order = sorted(members, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([joined([field(r[0]), field(r[2])]) for r in members[g]]) for g in order]
    top = tree([t[-1][0] for t in trees])
    assert len(got) == len(rows)
    for k, group in enumerate(order):
        for i, r in enumerate(members[group]):
            path = beside(trees[k], i) + beside(top, k)
            found = got[r[0]]
            assert (found.leaf, found.subroot, found.root) == (trees[k][0][i], trees[k][-1][0], top[-1][0])
            assert found.proof == "".join(d for a, b in path for d in a + b)
            assert (found.folded_root == found.root) == (r[0] % 5 != 0)


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, None)],
                                 "doc_id long, lang string, text string")
    got = manifest.prove_rows(docs, ("doc_id", "text")).collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1 and all(r.folded_root == r.root for r in got)
    assert manifest.prove_rows(docs.where("false"), ("doc_id", "text")).count() == 0


def test_page_verdicts_equal_plain_sql(spark, sf001, odd_dir):
    import duckdb
    for folder in (sf001, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(folder, 'pages.parquet')}'")
        want = con.execute(urls.PAGE_VERDICTS_SQL).fetchall()
        got = [tuple(r) for r in urls.page_verdicts(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rules_for_odd_urls(spark):
    rules = [("Org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), ("b.org", None, "block"),
             ("org", "/long", "allow"), ("c.org", "/", None)]
    cases = {None: ("", "", None, "allow"), "": ("", "", None, "allow"), "org/": ("", "", None, "allow"),
             "http://ORG": ("org", "", None, "allow"), "x://w.A.org/xyz?q#f": ("w.a.org", "/xyz", "a.org/x", "block"),
             "x://aa.org/x": ("aa.org", "/x", "org/", "allow"), "x://b.org#/": ("b.org", "", "b.org", "block"),
             "x://b.org/longer": ("b.org", "/longer", "org/long", "allow"), "x://c.org/": ("c.org", "/", "org/", "allow"),
             "x://d://org/": ("d:", "//org/", None, "allow"),
             "x://org/" + "é/" * 60_000: ("org", "/" + "é/" * 60_000, "org/", "allow")}
    rows = [(i, u, "s") for i, u in enumerate([*cases, *cases])]
    pages = spark.createDataFrame(rows, "page_id long, url string, salt string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.id: tuple(r)[1:] for r in urls.judge_urls(pages, table).collect()}
    assert got == {i: cases[u] for i, u, _ in rows}
    assert {r.verdict for r in urls.judge_urls(pages, table.where("false"), default="block").collect()} == {"block"}
    assert urls.judge_urls(pages.where("false"), table).count() == 0
    twice = spark.createDataFrame([(None, "x://org/"), (None, "x://org/")], "page_id long, url string")
    assert [r.rule for r in urls.judge_urls(twice, table).collect()] == ["org/"] * 2


def cheapest_repair(rows: list[tuple]) -> tuple:
    """Cost, edits and result of the cheapest repair by searching all of them in order of cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        ways = [(2, "I", i, r, f"{names[r]}:") for r in "ua"]
        if i < len(rows):
            _, role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if fault in ("", "truncated"):
                more = int(fault == "truncated")
                ways += [(2 + more, "R", i + 1, r, f"{names[r]}:{text}") for r in "ua"]
                ways.append((more, "K", i + 1, role[:1], f"{role}:{text}"))
        for price, edit, at, r, line in ways:
            if r and r in follows[last]:
                heapq.heappush(heap, (cost + price, audit + edit, at, r, (*out, line)))


def with_faults(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for turn, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not marks else "duplicate" if (role, text) in seen
                 else "" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, block):
    import random
    monkeypatch.setattr(turns, "BLOCK_ROWS", block)
    rng = random.Random(5)
    # Turns made up for the test, many of them out of order, empty, repeated or cut off.
    talks = {c: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "assistant", "system", "tool", ""]),
                  rng.choice(["Hi.", "Why?", "cut", " \n", "", "é! ", "x. y"])) for _ in range(rng.randrange(1, 15))]
             for c in range(150)}
    table = spark.createDataFrame([(c, *r, True) for c, rows in talks.items() for r in rows],
                                  "conv_id long, turn long, role string, text string, full boolean")
    got = {r.conv_id: tuple(r)[1:] for r in turns.repair_conversations(table).collect()}
    for conv, rows in talks.items():
        rows = with_faults(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode())))
        numbers = {r[0] for r in rows} - {None}
        faults = [r[3] for r in rows]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        assert got[conv] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                             *map(faults.count, ("blank", "duplicate", "truncated")), illegal,
                             *cheapest_repair(rows)), rows


def test_nulls_long_texts_and_no_conversations(spark):
    rows = [(1, None, None, None), (None, 1, "user", "x."), (2, 0, "user", "long " * 100_000 + " " * 100_000 + "."),
            (2, 1 << 60, "assistant", "ok."), (2, None, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in turns.repair_conversations(table).collect()}
    assert got == {1: (0, 1, 3, "D"), 2: ((1 << 60) - 1, 1, 3, "DKK")}
    assert turns.repair_conversations(table.where("false")).count() == 0
