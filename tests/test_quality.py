from spinledger.operators.quality import find_duplicate_keys, run_checks
from tests import made_up
from tests.support import collect_sorted_rows

SCHEMA = "shelf string, title string, copy int"
BOOKS = [
    ("a", "x", 1),
    ("a", "x", 1),
    ("a", "x", 1),
    ("a", None, 1),
    ("a", None, 1),
    ("b", "x", 1),
    ("b", "", 2),
]


def test_failed_check_or_missing_column_does_not_block_other_checks(spark):
    books_df = made_up.table(spark, SCHEMA, BOOKS)
    unique_keys = {"book": ["title", "copy"], "lost": ["missing"]}
    report_df = run_checks(
        books_df, not_null=["title", "missing", "copy"], unique=unique_keys
    )
    assert collect_sorted_rows(report_df) == [
        ("not_null", "copy", 7, 0, True),
        ("not_null", "missing", 7, None, False),
        ("not_null", "title", 7, 2, False),
        ("unique", "book", 7, 1, False),
        ("unique", "lost", 7, None, False),
    ]


def test_checks_run_per_group_and_always_report_expected_groups(spark):
    books_df = made_up.table(spark, SCHEMA, BOOKS)
    report_df = run_checks(
        books_df,
        unique={"book": ["shelf", "title"]},
        per="shelf",
        expected_groups=["a", "c"],
    )
    assert collect_sorted_rows(
        report_df.select("shelf", "rows_checked", "violations")
    ) == [("a", 5, 1), ("b", 2, 0), ("c", 0, 0)]
    assert collect_sorted_rows(find_duplicate_keys(books_df, ["title"])) == [("x", 4)]
