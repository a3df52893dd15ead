import re
import textwrap

from salestrata.llm.licence_texts import LICENCE_TEXTS
from salestrata.llm.licences import read_licence_folder, scan_licences
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import physical_plan

MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
BULLETED_BSD = re.sub(r"[1-3]\.", "*", BSD)
# The copyright holder is fictional.
HOLDER = "Copyright (c) 2019-2024 Example Holder"
BODY = generate_text(40, seed=1)
# Case name -> (document text, expected licences, whether the document is only licence text).
CASES = {
    "as published": (MIT, ["MIT"], True),
    "case and line ends": (
        f"{HOLDER}\n\n{MIT.upper()}".replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    "wrapped as a comment": (
        textwrap.indent(textwrap.fill(MIT, 22), " * "),
        ["MIT"],
        True,
    ),
    "spelling": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        ["MIT"],
        True,
    ),
    "other quotes": (MIT.replace('"', "”"), ["MIT"], True),
    "bullets, owner and reservation": (
        f"© Example\nAll rights reserved.\n{BULLETED_BSD.replace('HOLDER', 'OWNER')}",
        ["BSD-3-Clause"],
        True,
    ),
    "inside a document": (f"{BODY}\n\n{HOLDER}\n{MIT}\n{BODY}", ["MIT"], False),
    "a licence that contains another": (
        f"{BODY}\n{BSD}\n{BODY}",
        ["BSD-3-Clause"],
        False,
    ),
    "two notices": (
        f"{BODY}\nLicensed under CC BY-NC 4.0.\n{BODY}\n# SPDX-License-Identifier: Apache-2.0",
        ["Apache-2.0", "CC-BY-NC-4.0"],
        False,
    ),
    "a reservation": (
        f"{BODY}\nAll rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        False,
    ),
    "a changed word": (
        MIT.replace("without restriction", "with restriction"),
        [],
        False,
    ),
    "a missing paragraph": (MIT.rpartition("\n\n")[0], [], False),
    "a denial": ("This is not released under the MIT License.", [], False),
    "only a copyright line": (HOLDER, [], False),
}


def test_licence_matching_ignores_only_cosmetic_differences(spark, any_size):
    rows = [*enumerate(case[0] for case in CASES.values()), *make_edge_case_rows()]
    report = scan_licences(make_documents_df(spark, rows)).collect()
    actual = {row.doc_id: (row.licences, row.is_licence_text) for row in report}
    assert {name: actual.pop(i) for i, name in enumerate(CASES)} == {
        name: case[1:] for name, case in CASES.items()
    }
    assert actual == {doc_id: ([], False) for doc_id, _ in make_edge_case_rows()}
    assert len(report) == len(set(rows))
    assert len({row.digest for row in report if row.doc_id in range(5)}) == 1


def test_reads_licence_catalogue_from_folder(spark, tmp_path):
    # This licence is fictional.
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse it, and brew me a tea."
    )
    (tmp_path / "Blank.txt").write_text("...")
    docs_df = make_documents_df(
        spark, [(1, f"{HOLDER}\nUSE IT & BREW ME A TEA!"), (2, MIT), (3, "")]
    )
    report = scan_licences(docs_df, read_licence_folder(spark, str(tmp_path))).collect()
    assert {row.doc_id: row.licences for row in report} == {
        1: ["Tea-1.0"],
        2: [],
        3: [],
    }


def test_scan_plan_has_no_python_operators(spark):
    plan = physical_plan(scan_licences(make_documents_df(spark, [(1, MIT)])))
    assert not re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan)


def test_empty_input_returns_no_licences(spark):
    assert scan_licences(make_documents_df(spark, [])).isEmpty()
