"""Edits of config documents, on made-up documents and on the landed ones."""

import os
import random
import re
import tomllib
from collections import defaultdict

import pytest

from driftwatch import jobs
from driftwatch.plans import commands
from driftwatch.plans.landed import Landed
from driftwatch.sources.config_edit import edit_config, in_common
from driftwatch.sources.tables import read_state, read_table
from tests.model import first_landings, load

MARK = "﻿"


def entries(text):
    content = tomllib.loads(text.removeprefix(MARK))
    variables, searches = content.pop("vars", {}), content.pop("searches", [])
    return variables, searches, content


def pairs(searches):
    return [(search["name"], search["query"]) for search in searches]


def lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text.removeprefix(MARK))


def made_up_document(chosen):
    """Entries in every form that TOML has, between comments and other tables."""

    def string(value):
        return chosen.choice([f'"{value}"', f"'{value}'", f'"""\n{value}"""', f"'''{value}'''"])

    def note():
        return chosen.choice(["", " # note = ' \"", "\t"])

    variables = {f"v{i}": chosen.choice("abc]}#") for i in chosen.sample(range(8), chosen.randint(0, 5))}
    searches = [(chosen.choice("xyz"), chosen.choice("12#")) for _ in range(chosen.randint(0, 5))]
    top, tables = ["# top", f"title = 'x'{note()}"], [["[other]", "vars = 'no'", "x = [", "  1, # ]", "  2]", "", "# end"]]
    form = chosen.choice(["table", "dotted", "inline"])
    if form == "dotted":
        top += [f"vars.{name} = {string(value)}{note()}" for name, value in variables.items()]
    elif form == "inline":
        top.append("vars = {" + ", ".join(f"{name} = '{value}'" for name, value in variables.items()) + "}" + note())
    else:
        tables.append(["[vars]", "# about", *(f'"{name}" = {string(value)}{note()}' for name, value in variables.items()), ""])
    if chosen.random() < 0.5:
        items = [f"{{name='{name}', query = \"{query}\", extra = {{a=[1,'}}']}}}}" for name, query in searches]
        top.append("searches = [" + chosen.choice([", ", ",\n # {c}\n"]).join(items) + "]" + note())
    else:
        more = lambda: ["z = 1", "[searches.meta]", "k = 2021-01-01"] if chosen.random() < 0.3 else []
        tables.append([line for name, query in searches for line in [
            "# before", "[[searches]]", f"name = {string(name)}", "# in", f"query = {string(query)}", *more(), "# after", ""]])
    chosen.shuffle(tables)
    text = "\n".join(line for part in (top, *tables) for line in part) + chosen.choice(["", "\n"])
    return chosen.choice(["", MARK]) + text.replace("\n", chosen.choice(["\n", "\r\n"]))


def test_edits_change_entries_and_nothing_else():
    chosen = random.Random(6)
    for _ in range(3000):
        text = made_up_document(chosen)
        variables, searches, others = entries(text)
        wanted = {name: chosen.choice([value, "new\n\x7f"]) for name, value in variables.items() if chosen.random() < 0.8}
        wanted |= {f"w{i}": "q" for i in range(chosen.randint(0, 2))}
        found = [pair for pair in pairs(searches) if chosen.random() < 0.7] + [("n", "é")] * chosen.randint(0, 1)
        if chosen.random() < 0.3:
            chosen.shuffle(found)
        edited = edit_config(text, wanted, found)
        new_variables, new_searches, new_others = entries(edited)
        assert (new_variables, pairs(new_searches), new_others) == (wanted, found, others)
        assert all(searches[i] == new_searches[j] for i, j in in_common(pairs(searches), found))
        rest = iter(lines(edited))
        for line in lines(text):
            if line.startswith(("# top", "title", "[other]", "vars = 'no'", "# end", "# about", "# before", "# after")):
                assert any(line in (other, other.rstrip("\n")) for other in rest)
        assert edit_config(text, variables, pairs(searches)) == text


def test_as_many_entries_stay_as_can():
    chosen = random.Random(1)
    for _ in range(2000):
        old, new = ([chosen.randrange(4) for _ in range(chosen.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
        for i, a in enumerate(old):
            for j, b in enumerate(new):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        found = in_common(old, new)
        assert len(found) == longest[-1][-1] and all(old[i] == new[j] for i, j in found)
        assert all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:]))


def test_a_tag_variable_keeps_its_comment():
    text = '[vars]\nhome_tag_id = "4" # Home\nown = \'x\'\n'
    assert edit_config(text, {"home_tag_id": "5", "own": "x"}, []) == text.replace('"4"', '"5"')


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_landed_documents_are_edited_to_the_synced_state(spark, data, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    wanted = defaultdict(lambda: ({}, []))
    for row in jobs.sync_from_landed(spark, root).filter("synced").orderBy("pos").collect():
        if row.kind == "var":
            wanted[row.account_id][0][row.name] = row.value
        else:
            wanted[row.account_id][1].append((row.name, row.value))
    bodies = {key: row["body"] for key, row in first_landings(load(root, "config_docs"), "doc_id").items()}
    rows = jobs.sync_in_place(spark, root).collect()
    assert rows and len({row.account_id for row in rows}) == len(rows)
    for row in rows:
        old, new = entries(bodies[row.doc_id]), entries(row.body)
        assert (new[0], pairs(new[1])) == wanted[row.account_id] and new[2] == old[2]
        assert row.changed == ((old[0], pairs(old[1])) != wanted[row.account_id]) == (row.body != bodies[row.doc_id])

    config_docs = read_table(spark, root, "config_docs")
    parsed = Landed.parse(config_docs, read_table(spark, root, "api_snapshots"))
    commands.run_sync_in_place(read_state(spark, root), parsed, config_docs, scratch_dir, "1")
    saved = {row.account_id: row.body for row in commands.read_documents(spark, scratch_dir).collect()}
    assert {row.account_id: row.body for row in rows}.items() <= saved.items()
    assert all((entries(body)[0], pairs(entries(body)[1])) == wanted[account] for account, body in saved.items())
