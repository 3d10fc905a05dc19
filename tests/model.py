"""A direct, per-account Python model of the reconcile semantics.

It loops over accounts and rows with dictionaries, exactly as the rules read, and is
used only to cross-check the Spark jobs on small tables.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

PH = re.compile(r"\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}")
ESC = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"), ("`", "&#x60;"), ("=", "&#x3D;")]


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def first_landings(rows, key):
    """Each upload or fetch once: the first landing of its id."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["body"] is None, r["body"] or "")):
        first.setdefault(r[key], r)
    return first


def tag_var_name(name: str) -> str:
    out = "".join(c.lower() if (c.isascii() and c.isalnum()) else "_" for c in name)
    if out.endswith("_"):
        out = out[:-1]
    return out + "_tag_id"


def problem(t: str) -> str | None:
    if "{{{" in t:
        return "triple"
    if "\\{{" in t:
        return "escaped"
    if any(m in ("this", "else") for m in PH.findall(t)):
        return "reserved"
    if "{{" in PH.sub("", t):
        return "leftover"
    return None


def escape(v: str) -> str:
    for a, b in ESC:
        v = v.replace(a, b)
    return v


def render(t: str, variables: dict, esc: bool = True) -> str:
    return PH.sub(lambda m: (escape if esc else str)(variables.get(m.group(1), "")), t)


def by_account(rows: list[dict]) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[r["account_id"]].append(r)
    return out


def pull_vars(tags: list[dict]) -> dict:
    """account -> {var_name: (id text, tag name, pos)}"""
    out: dict = defaultdict(dict)
    for t in sorted(tags, key=lambda r: r["pos"]):
        out[t["account_id"]][tag_var_name(t["name"])] = (str(int(t["tag_id"])), t["name"], t["pos"])
    return out


def key(s: str) -> bytes:
    return s.encode("utf-8")


def templatize(query: str, tag_vars: dict, local: dict | None) -> str:
    for name in sorted(tag_vars, key=key):
        query = query.replace(f"tag_id:{tag_vars[name]}", f"tag_id:{{{{ {name} }}}}")
    if local:
        for name in sorted(local, key=key):
            if local[name]:
                query = query.replace(local[name], f"{{{{ {name} }}}}")
    return query


class Model:
    def __init__(self, tables: dict[str, list[dict]]):
        self.accounts = {r["account_id"]: r["has_config"] for r in tables["accounts"]}
        self.local_vars = defaultdict(dict)
        for r in tables["local_vars"]:
            self.local_vars[r["account_id"]][r["var_name"]] = r["var_value"]
        self.local = by_account(tables["local_searches"])
        self.remote = by_account(tables["remote_searches"])
        self.pv = pull_vars(tables["feed_tags"])

    def tag_values(self, a) -> dict:
        return {n: v[0] for n, v in self.pv.get(a, {}).items()}

    def pull_searches(self) -> list[tuple]:
        out = []
        for a, rows in self.remote.items():
            local = self.local_vars.get(a) if self.accounts.get(a) else None
            for r in rows:
                out.append((a, r["pos"], r["name"], templatize(r["query"], self.tag_values(a), local)))
        return out

    def diff(self, esc: bool = True, remote_override: dict | None = None, accounts: set | None = None):
        changes, errors = [], []
        targets = [a for a, h in self.accounts.items() if h] if accounts is None else sorted(accounts)
        for a in targets:
            remote = self.remote.get(a, []) if remote_override is None else remote_override.get(a, [])
            sides = {}
            bad = False
            for stage, rows, variables, tpl in (
                ("desired", self.local.get(a, []), self.local_vars.get(a, {}), lambda q: q),
                ("current", remote, self.tag_values(a), lambda q, tv=self.tag_values(a): templatize(q, tv, None)),
            ):
                latest = {}
                for r in sorted(rows, key=lambda r: r["pos"]):
                    t = tpl(r["query"])
                    p = problem(t)
                    if p:
                        errors.append((a, stage, r["pos"], r["name"]))
                        bad = True
                        continue
                    latest[r["name"]] = (render(t, variables, esc), t)
                sides[stage] = latest
            if bad:
                continue
            cur, des = sides["current"], sides["desired"]
            first, last = [], []
            for n in sorted(des, key=key):
                if n not in cur:
                    first.append((n, "create", des[n][1], None, des[n][0]))
                elif cur[n][0] != des[n][0]:
                    first.append((n, "update", des[n][1], cur[n][0], des[n][0]))
            for n in sorted(cur, key=key):
                if n not in des:
                    last.append((n, "delete", cur[n][1], cur[n][0], None))
            for i, c in enumerate(first + last, 1):
                changes.append((a, i, *c))
        return changes, errors

    def compared(self, errors) -> set:
        withheld = {e[0] for e in errors}
        return {a for a, h in self.accounts.items() if h and a not in withheld}

    def push_result(self, esc: bool = True) -> dict:
        changes, errors = self.diff(esc)
        out = {}
        for a in self.compared(errors):
            cur = {}
            for r in sorted(self.remote.get(a, []), key=lambda r: r["pos"]):
                t = templatize(r["query"], self.tag_values(a), None)
                cur[r["name"]] = render(t, self.tag_values(a), esc)
            out[a] = cur
        for a, _, n, op, _, _, new in changes:
            if op == "delete":
                del out[a][n]
            else:
                out[a][n] = new
        return out

    def residual(self, esc: bool = True):
        pushed = self.push_result(esc)
        override = {a: [{"pos": i, "name": n, "query": q} for i, (n, q) in enumerate(sorted(d.items()))] for a, d in pushed.items()}
        return self.diff(esc, remote_override=override, accounts=set(pushed))[0]
