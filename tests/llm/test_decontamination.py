from salestrata.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

# All questions are synthetic test data.
TRIP_TEMPLATE = (
    "{0} cycles {2} {3} to visit {1}, rests for {4} minutes, and then {0} cycles the same {2} {3} "
    "back with {1}. How far did {0} ride in total?"
)
BENCHMARK_ITEMS = [
    (1, TRIP_TEMPLATE.format("Mara", "Tobias", "12", "km", "30")),
    (2, "What is the square root of 81?"),
    (3, generate_text(40, seed=1)),
    (4, "Why not?"),
    (5, None),
    (6, ""),
    (7, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
]
# Case name -> (document text, expected `item_ids`, expected `reparameterised`).
CASES = {
    "copy": (BENCHMARK_ITEMS[0][1], [1], False),
    "other case and layout": (
        BENCHMARK_ITEMS[0][1].upper().replace(" ", " “\n"),
        [1],
        False,
    ),
    "new parameters": (
        TRIP_TEMPLATE.format("Zoë", "Li", "1,200.5", "miles", "five"),
        [1],
        True,
    ),
    "joined unit": (
        TRIP_TEMPLATE.format("Ann", "Bo", "7", "m", "2").replace("7 m", "7m"),
        [1],
        True,
    ),
    "two names become one": (
        TRIP_TEMPLATE.format("Ann", "Ann", "3", "km", "9"),
        [],
        False,
    ),
    "a number splits": (
        TRIP_TEMPLATE.format("Al", "Bo", "3", "km", "9").replace("3", "4", 1),
        [],
        False,
    ),
    "short item": ("what is the square root of 49", [2], True),
    "thirteen words of an item": (" ".join(words(40, seed=1)[9:22]), [3], False),
    "twelve words of an item": (" ".join(words(40, seed=1)[9:21]), [], False),
    "two items": (f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}", [2, 3], False),
    "item too short to tell": ("Why not?", [], False),
    "nothing but slots": (" ".join(map(str, range(50, 80))), [], False),
}


def test_detects_copies_and_consistently_reparameterised_variants(spark, any_size):
    texts = [
        f"{generate_text(30, seed=2)} xx {case[0]} yy {generate_text(30, seed=3)}"
        for case in CASES.values()
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    benchmark_df = make_documents_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id"
    )
    report = contamination_report(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    actual = {row.doc_id: (row.item_ids, row.reparameterised) for row in report}
    assert {name: actual[i] for i, name in enumerate(CASES)} == {
        name: case[1:] for name, case in CASES.items()
    }
    assert len(report) == len(rows)
    assert sum(row.contaminated for row in report) == sum(
        bool(case[1]) for case in CASES.values()
    )


def test_detects_mostly_numeric_questions_with_different_numbers(spark):
    def format_numbers(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    # These questions are synthetic test data.
    marks_template = (
        "A class of {} pupils sat {} tests and the teacher wrote down these marks: {}"
    )
    items = [
        "What is the mean of 12, 15, 18, 21, 24 and 30?",
        f"Find the largest among {format_numbers(1, 20)}",
        marks_template.format(20, 2, f"{format_numbers(40, 18)}, 7, 7"),
    ]
    cases = [
        ("What is the mean of 3, 5, 8, 13, 22 and 34?", [0]),
        (f"Find the largest among {format_numbers(50, 20)}", [1]),
        (marks_template.format(30, 3, format_numbers(60, 20)), [2]),
        (f"a table of readings {format_numbers(50, 40)} and 9", []),
    ]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    report_df = contamination_report(
        docs_df, make_documents_df(spark, enumerate(items), "item_id")
    )
    assert [row.item_ids for row in sorted(report_df.collect())] == [
        expected_ids for _, expected_ids in cases
    ]


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine too"), (2, None)]
    docs_df = make_documents_df(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[2][1])]
    )
    result_df = drop_contaminated(
        docs_df,
        make_documents_df(
            spark, [*BENCHMARK_ITEMS[:2], (None, BENCHMARK_ITEMS[2][1])], "item_id"
        ),
    )
    assert result_df.columns == docs_df.columns
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert contamination_report(
        make_documents_df(spark, []),
        make_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, BENCHMARK_ITEMS),
            make_documents_df(spark, [], "item_id"),
        ).count()
        == 7
    )
