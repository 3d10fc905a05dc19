"""Diagnostics and histories against direct Python computations over whole tables."""

import os
from collections import Counter, defaultdict

import pytest

from driftwatch import jobs
from tests.model import Model, PH, first_landings, key, load, problem, render, tag_var_name, templatize
from tests.test_landed import _fetch_check, _upload_check

SETS = ["sf0.001", "odd"]
STATE = ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _got(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=SETS)
def case(request):
    root = _root(request.param)
    tables = {t: load(root, t) for t in STATE}
    return root, tables, Model(tables)


def test_undefined_and_unused(spark, case):
    root, t, m = case
    expected = set()
    for r in t["local_searches"]:
        if problem(r["query"]) is None:
            for n in set(PH.findall(r["query"])):
                if n not in m.local_vars.get(r["account_id"], {}):
                    expected.add((r["account_id"], r["pos"], r["name"], n))
    assert _got(jobs.undefined_placeholders(spark, root), ["account_id", "pos", "name", "var_name"]) == sorted(expected)
    refs = defaultdict(set)
    for r in t["local_searches"]:
        refs[r["account_id"]].update(PH.findall(r["query"]))
    for a, vs in m.local_vars.items():
        for n, v in vs.items():
            refs[a].update(x for x in PH.findall(v) if x != n)
    unused = sorted((a, n, v) for a, vs in m.local_vars.items() for n, v in vs.items() if n not in refs[a])
    assert _got(jobs.unused_vars(spark, root), ["account_id", "var_name", "var_value"]) == unused


def test_tag_references(spark, case):
    import re

    root, t, m = case
    ids = defaultdict(set)
    for r in t["feed_tags"]:
        ids[r["account_id"]].add(int(r["tag_id"]))
    orphans = set()
    runs_by_row = {}
    for r in t["remote_searches"]:
        runs = set(re.findall(r"tag_id:([0-9]+)", r["query"]))
        runs_by_row[(r["account_id"], r["pos"])] = (runs, r["query"])
        for run in runs:
            if int(run) not in ids[r["account_id"]]:
                orphans.add((r["account_id"], r["pos"], r["name"], run))
    assert _got(jobs.orphan_tag_references(spark, root), ["account_id", "pos", "name", "ref_id"]) == sorted(orphans)
    rows_of = defaultdict(list)
    for (a, pos), v in runs_by_row.items():
        rows_of[a].append(v)
    expected = []
    for r in t["feed_tags"]:
        tid = int(r["tag_id"])
        exact = sum(1 for runs, q in rows_of[r["account_id"]] if any(int(x) == tid for x in runs))
        text = sum(1 for runs, q in rows_of[r["account_id"]] if f"tag_id:{tid}" in q and not any(int(x) == tid for x in runs))
        expected.append((r["account_id"], r["pos"], exact, text))
    assert _got(jobs.tag_reference_counts(spark, root), ["account_id", "pos", "searches", "prefix_only"]) == sorted(expected)


def test_duplicate_free_latest_and_losses(spark, case):
    root, t, m = case
    latest_local = {}
    for r in sorted(t["local_searches"], key=lambda r: r["pos"]):
        if m.accounts.get(r["account_id"]):
            latest_local[(r["account_id"], r["name"])] = r["query"]
    pulled = {}
    for a, pos, name, q in sorted(m.pull_searches(), key=lambda x: x[1]):
        pulled[(a, name)] = q
    expected = []
    for k, q in latest_local.items():
        if k not in pulled:
            expected.append((*k, "dropped", q, None))
        elif pulled[k] != q:
            expected.append((*k, "changed", q, pulled[k]))
    cols = ["account_id", "name", "status", "local_query", "synced_query"]
    assert _got(jobs.sync_losses(spark, root), cols) == sorted(expected)


def test_render_and_report(spark, case):
    root, t, m = case
    expected = []
    for r in t["local_searches"]:
        if problem(r["query"]) is None:
            expected.append((r["account_id"], r["pos"], render(r["query"], m.local_vars.get(r["account_id"], {}))))
    assert _got(jobs.render_searches(spark, root), ["account_id", "pos", "rendered"]) == sorted(expected)
    changes, _ = m.diff()
    lines = []
    for a, seq, name, op, tpl, old, new in changes:
        marker = {"create": "+", "update": "~", "delete": "-"}[op]
        lines += [(a, seq, 1, f"{marker} {name}"), (a, seq, 2, tpl), (a, seq, 3, old if op == "delete" else new)]
    assert _got(jobs.diff_report(spark, root), ["account_id", "seq", "line_no", "line"]) == sorted(lines)


def test_escape_only_and_renames(spark, case):
    root, t, m = case
    changes, _ = m.diff()
    expected = []
    for a, seq, name, op, tpl, old, new in changes:
        if op == "update":
            plain = render(tpl, m.local_vars.get(a, {}), esc=False)
            if plain == old:
                expected.append((a, name, old, new, plain))
    cols = ["account_id", "name", "old_query", "new_query", "unescaped_query"]
    assert _got(jobs.escape_only_updates(spark, root), cols) == sorted(expected)
    deletes = [(c[0], c[2], c[5]) for c in changes if c[3] == "delete"]
    creates = [(c[0], c[2], c[6]) for c in changes if c[3] == "create"]
    pairs = sorted((a, dn, cn, q) for a, dn, q in deletes for a2, cn, q2 in creates if a == a2 and q == q2)
    assert _got(jobs.rename_candidates(spark, root), ["account_id", "old_name", "new_name", "query"]) == pairs


def test_summaries(spark, case):
    root, t, m = case
    changes, errors = m.diff()
    withheld = {e[0] for e in errors}
    per = Counter((c[0], c[3]) for c in changes)
    expected = sorted(
        (a, per[(a, "create")], per[(a, "update")], per[(a, "delete")], a in withheld)
        for a, h in m.accounts.items() if h
    )
    cols = ["account_id", "creates", "updates", "deletes", "withheld"]
    assert _got(jobs.drift_summary(spark, root), cols) == expected
    n = Counter(c[0] for c in changes)
    sizes = {}
    for table in ("local_vars", "local_searches", "remote_searches", "feed_tags"):
        sizes[table] = Counter(r["account_id"] for r in t[table])
    fleet = sorted(
        (a, h, sizes["local_vars"][a], sizes["local_searches"][a], sizes["remote_searches"][a], sizes["feed_tags"][a],
         bool(h and a in withheld), n[a] if h else 0)
        for a, h in m.accounts.items()
    )
    cols = ["account_id", "has_config", "vars", "local_searches", "remote_searches", "tags", "withheld", "changes"]
    assert _got(jobs.fleet_summary(spark, root), cols) == fleet
    counts = sorted([n[a] for a in m.compared(errors)])
    q = {r.quantile: r.changes for r in jobs.drift_size_quantiles(spark, root).collect()}
    assert q[1.0] == counts[-1]
    for frac in (0.5, 0.9, 0.99):
        lo, hi = (frac - 0.01) * len(counts), (frac + 0.01) * len(counts)
        ranks = [i + 1 for i, v in enumerate(counts) if v == q[frac]]
        assert any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_sync_until_stable(spark, case):
    root, t, m = case
    got = {r.account_id: (r.fixpoint_run, r.second_run_changes) for r in jobs.sync_until_stable(spark, root).collect()}
    pv = {a: {n: v[0] for n, v in d.items()} for a, d in m.pv.items()}

    def step(variables, a):
        searches = sorted((r["pos"], r["name"], templatize(r["query"], pv.get(a, {}), variables)) for r in m.remote.get(a, []))
        merged = dict(variables)
        merged.update(pv.get(a, {}))
        return merged, searches

    for a, h in m.accounts.items():
        v0 = dict(m.local_vars.get(a, {})) if h else {}
        s0 = sorted((r["pos"], r["name"], r["query"]) for r in m.local.get(a, [])) if h else []
        states = [(v0, s0)]
        for _ in range(3):
            states.append(step(states[-1][0], a))
        diffs = [states[k] != states[k + 1] for k in range(3)]
        fix = next(k for k in range(3) if not diffs[k])
        assert got[a] == (fix, diffs[1]), a


def test_nested_expansion(spark, case):
    root, t, m = case
    got = {(r.account_id, r.var_name): (r.status, r.expanded, r.depth) for r in jobs.nested_var_expansion(spark, root).collect()}
    for a, vs in m.local_vars.items():
        def reach(n, seen):
            return [x for x in PH.findall(vs[n]) if x in vs] if problem(vs[n]) is None else []

        for n in vs:
            # status by exhaustive search over reference paths
            stack, invalid, cycle = [(n, (n,))], False, False
            while stack:
                cur, path = stack.pop()
                if problem(vs[cur]) is not None:
                    invalid = True
                    continue
                for x in reach(cur, path):
                    if x in path:
                        cycle = True
                    else:
                        stack.append((x, path + (x,)))
            status = "invalid" if invalid else "cycle" if cycle else "ok"
            assert got[(a, n)][0] == status, (a, n)
            if status == "ok":
                def expand(x):
                    return PH.sub(lambda mt: expand(mt.group(1)) if mt.group(1) in vs else "", vs[x])

                def depth(x):
                    refs = reach(x, ())
                    return 0 if not refs else 1 + max(depth(y) for y in refs)

                assert got[(a, n)][1:] == (expand(n), depth(n)), (a, n)


def test_histories(spark, case):
    root, t, m = case
    fetches = first_landings(load(root, "api_snapshots"), "fetch_id")
    checks = {f: _fetch_check(r) for f, r in fetches.items()}
    by_acc = defaultdict(list)
    for f, r in fetches.items():
        if r["endpoint"] == "saved_searches" and checks[f][0] is None:
            by_acc[r["account_id"]].append((r["fetched_at"], f))
    expected = []
    for a, fs in by_acc.items():
        fs.sort()
        for (_, prev), (_, cur) in zip(fs, fs[1:]):
            old = dict(checks[prev][1])
            new = dict(checks[cur][1])
            for n in set(old) | set(new):
                if n not in old:
                    expected.append((cur, prev, n, "create", None, new[n]))
                elif n not in new:
                    expected.append((cur, prev, n, "delete", old[n], None))
                elif old[n] != new[n]:
                    expected.append((cur, prev, n, "update", old[n], new[n]))
    cols = ["fetch_id", "prev_fetch_id", "name", "op", "old_query", "new_query"]
    assert _got(jobs.remote_change_history(spark, root), cols) == sorted(expected)

    uploads = first_landings(load(root, "config_docs"), "doc_id")
    docs = defaultdict(list)
    for d, r in uploads.items():
        check = _upload_check(r["body"])
        if check[0] is None:
            doc = check[1] or {}
            docs[r["account_id"]].append((r["saved_at"], d, doc))
    expected = []
    for a, ds in docs.items():
        ds.sort(key=lambda x: (x[0], x[1]))
        for (_, prev, od), (_, cur, nd) in zip(ds, ds[1:]):
            for kind, o, n in (
                ("var", od.get("vars", {}), nd.get("vars", {})),
                ("search", {e["name"]: e["query"] for e in od.get("searches", [])}, {e["name"]: e["query"] for e in nd.get("searches", [])}),
            ):
                for k in set(o) | set(n):
                    if k not in o:
                        expected.append((cur, prev, kind, k, "create", None, n[k]))
                    elif k not in n:
                        expected.append((cur, prev, kind, k, "delete", o[k], None))
                    elif o[k] != n[k]:
                        expected.append((cur, prev, kind, k, "update", o[k], n[k]))
    cols = ["doc_id", "prev_doc_id", "kind", "name", "op", "old_value", "new_value"]
    assert _got(jobs.config_change_history(spark, root), cols) == sorted(expected)


def test_out_of_order(spark, case):
    root, t, m = case
    first = list(first_landings(load(root, "api_snapshots"), "fetch_id").values())
    expected = []
    for f in first:
        newer = sum(1 for g in first if g["account_id"] == f["account_id"] and g["endpoint"] == f["endpoint"]
                    and g["fetched_at"] > f["fetched_at"] and g["landed_at"] < f["landed_at"])
        if newer:
            expected.append((f["fetch_id"], newer))
    assert _got(jobs.out_of_order_fetches(spark, root), ["fetch_id", "newer_count"]) == sorted(expected)


def test_sketch_bounds(spark, case):
    root, t, m = case
    exact = defaultdict(set)
    for r in t["remote_searches"]:
        exact[r["account_id"]].add(r["query"])
    got = {r.account_id: r.distinct_queries for r in jobs.distinct_remote_queries_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for a, qs in exact.items():
        n = len(qs)
        assert (got[a] == n) if n < 100 else abs(got[a] - n) <= 0.05 * n
    holders = defaultdict(set)
    for r in t["feed_tags"]:
        holders[tag_var_name(r["name"])].add(r["account_id"])
    c = sorted((len(v) for v in holders.values()), reverse=True)
    N = len({r["account_id"] for r in t["feed_tags"]})
    c50 = c[min(49, len(c) - 1)]
    top = {r.var_name: r.accounts for r in jobs.popular_tag_names_approx(spark, root).collect()}
    assert len(top) <= 50
    for name, est in top.items():
        assert abs(est - len(holders[name])) <= 0.01 * N
        assert len(holders[name]) >= c50 - 0.01 * N
    for name, v in holders.items():
        if len(v) > c50 + 0.01 * N:
            assert name in top


def test_tag_references_on_made_up_searches(spark):
    """Made-up searches whose tag references are orphaned, zero-padded, prefixes of
    longer ids, zero, longer than any 64-bit id, or repeated; against a brute force."""
    import re

    from driftwatch.plans import audit
    from driftwatch.sources.tables import State

    tags = [(1, 0, 18446744073709551615, "Max"), (1, 1, 12, "Twelve"), (1, 2, 0, "Zero"), (2, 0, 5, "Five")]
    searches = [
        (1, 0, "a", "tag_id:12 OR tag_id:0012 OR tag_id:123"),
        (1, 1, "b", "tag_id:000 tag_id:18446744073709551615 tag_id:184467440737095516150000"),
        (1, 2, "c", "no references, tag_id: 12, tagid:12"),
        (1, 3, "d", "(tag_id:1)tag_id:12tag_id:99"),
        (2, 0, "e", "tag_id:5 tag_id:12 tag_id:05"),
        (3, 0, "f", "tag_id:7"),
    ]
    from decimal import Decimal

    spark_tags = spark.createDataFrame([(a, p, Decimal(t), n) for a, p, t, n in tags],
                                       "account_id bigint, pos bigint, tag_id decimal(20,0), name string")
    spark_searches = spark.createDataFrame(searches, "account_id bigint, pos bigint, name string, query string")
    empty = spark.createDataFrame([], "account_id bigint")
    state = State(accounts=empty, local_vars=empty, local_searches=empty, remote_searches=spark_searches, feed_tags=spark_tags)

    ids = defaultdict(set)
    for a, _, t, _ in tags:
        ids[a].add(int(t))
    runs = {(a, p): set(re.findall(r"tag_id:([0-9]+)", q)) for a, p, _, q in searches}
    orphans = sorted((a, p, n, run) for a, p, n, q in searches for run in runs[(a, p)] if int(run) not in ids[a])
    assert len(orphans) > 4
    assert _got(audit.orphan_tag_references(state), ["account_id", "pos", "name", "ref_id"]) == orphans

    counts = []
    for a, tp, t, _ in tags:
        exact = sum(1 for sa, sp, _, q in searches if sa == a and any(int(r) == int(t) for r in runs[(sa, sp)]))
        prefix = sum(1 for sa, sp, _, q in searches if sa == a and f"tag_id:{int(t)}" in q
                     and not any(int(r) == int(t) for r in runs[(sa, sp)]))
        counts.append((a, tp, exact, prefix))
    assert _got(audit.tag_reference_counts(state), ["account_id", "pos", "searches", "prefix_only"]) == sorted(counts)


def test_value_overlaps_on_made_up_values(spark):
    """Made-up variables with one- to three-character values, equal values, repeated
    characters, empty values and non-ASCII text; against a brute force."""
    from driftwatch.plans import audit

    rows = [
        (1, "a", "x"), (1, "b", "xx"), (1, "c", "axxb"), (1, "d", "aaaa"), (1, "e", "aaaaaaaa"),
        (1, "f", "aaaa"), (1, "g", ""), (1, "h", "is:unread"), (1, "i", "is:unread tag_id:1"),
        (2, "a", "ab"), (2, "b", "cabd"), (2, "c", "žluť"), (2, "d", "kůň žluťoučký"), (2, "e", "ab"),
        (3, "only", "alone"),
    ]
    df = spark.createDataFrame(rows, "account_id bigint, var_name string, var_value string")
    expected = sorted(
        (a, n1, n2, n1 < n2)
        for a, n1, v1 in rows for b, n2, v2 in rows
        if a == b and n1 != n2 and v1 and v2 and v1 in v2
    )
    assert len(expected) > 10
    assert _got(audit.var_value_overlaps(df), ["account_id", "inner_var", "outer_var", "shadows"]) == expected


def test_value_overlaps_with_a_very_long_value(spark):
    """A made-up value whose copies, one for each of its places, would take some 80 GB."""
    from driftwatch.plans import audit

    long = " ".join(map(str, range(50_000)))
    rows = [(1, "long", long), (1, "end", "49998 49999"), (1, "far", long[150_000:150_100]), (1, "none", "49998 49997"), (1, "one", "7")]
    df = spark.createDataFrame(rows, "account_id bigint, var_name string, var_value string")
    expected = sorted((1, n1, n2, n1 < n2) for _, n1, v1 in rows for _, n2, v2 in rows if n1 != n2 and v1 in v2)
    assert (1, "end", "long", True) in expected
    assert _got(audit.var_value_overlaps(df), ["account_id", "inner_var", "outer_var", "shadows"]) == expected
