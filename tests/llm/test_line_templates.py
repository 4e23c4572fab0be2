"""Lines from recurring templates go, other lines stay."""

from __future__ import annotations

import pytest

from larkspur.llm.line_templates import drop_template_lines


def test_templates_with_variable_fields(spark):
    people = ["Ann", "Bob", "Cyd", "Dan", "Eve", "Fay", "Gus", "Hal", "Ida", "Jon", "Kim", "Lea"]
    rows = []
    for i, name in enumerate(people):
        rows.append((i, f"{name} has {name} own words {name}.\nPosted on 2024-01-{i:02d} at noon by {name} in the news\n\n"
                        f"Posted on the wall {name} wrote {name} and {name} {name} went {i}\nAll rights reserved.", i))
    rows += [(50, "Posted on 1 at noon by Zed in the news\nshort line", 0), (51, None, 0), (52, "", 0), (None, "All rights reserved.", 0),
             (53, "All rights reserved.\nkeep", 0), (53, "All rights reserved.\nkeep", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, at int")
    got = sorted(((r.doc_id if r.doc_id is not None else -1, r.n_lines, r.n_removed, r.kept) for r in drop_template_lines(df).collect()))
    want = [(i, 5, 2, f"{n} has {n} own words {n}.\n\nPosted on the wall {n} wrote {n} and {n} {n} went {i}") for i, n in enumerate(people)]
    assert got == sorted([*want, (50, 2, 1, "short line"), (52, 1, 0, ""), (-1, 1, 1, ""), (53, 2, 1, "keep"), (53, 2, 1, "keep")]
                         + [(51, 0, 0, None)], key=lambda r: r[:3])
    assert drop_template_lines(df.limit(0)).count() == 0


def test_documents_without_an_id_keep_their_own_lines(spark):
    rows = [(i, f"All rights reserved.\nown {'x' * i}") for i in range(12)] + [(None, "All rights reserved.\nfirst"), (None, "unique\nsecond"), (3, "apart")]
    found = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.kept for r in found.where("doc_id is null or doc_id = 3").collect()) == ["apart", "first", "own xxx", "unique\nsecond"]


def test_very_many_boilerplate_lines(spark):
    words = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, "\n".join([*(f"All rights reserved {n}" for n in range(60_000 if i == 0 else 10)), f"{words(i)} own {words(i)}"])) for i in range(12)]
    found = {r.doc_id: (r.n_removed, r.kept) for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (60_000 if i == 0 else 10, f"{words(i)} own {words(i)}") for i in range(12)}


@pytest.mark.parametrize("n", [20, 500, 4000])
def test_common_field_values_are_fields_in_a_corpus_of_any_size(spark, n):
    value = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, f"Shared by user {value(i % 100)} with the group {value(i * 7 // 10 % 100)} last week\nown {value(i)} text {value(i * 3)}") for i in range(n)]
    found = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == n and all(r.kept == rows[r.doc_id][1].split("\n")[1] for r in found)


def test_lines_of_one_or_two_words(spark):
    rows = [(i, f"Share\nRead more\n \nPage {i}\n{i}\n{chr(0x4E00 + i)}在{i}年\n{chr(97 + i)}") for i in range(12)]
    found = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in found} == {i: f" \n{chr(0x4E00 + i)}在{i}年\n{chr(97 + i)}" for i in range(12)}
