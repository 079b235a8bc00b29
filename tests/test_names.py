import pytest

from tests.compare import assert_rows
from tierlake.operators import names


@pytest.fixture(scope="module")
def authority(frame):
    rows = [
        (1, "Alba"),
        (1, "ALBA "),
        (1, "Alba"),
        (1, "Former"),
        (2, "Twin"),
        (3, "twin"),
        (4, None),
        (None, "Lost"),
    ]
    return frame(rows, "code int, name string")


@pytest.fixture(scope="module")
def known(authority):
    return names.build_name_map(authority, "code", "name")


@pytest.fixture(scope="module")
def prices(frame):
    rows = [
        (1, " alba", 2013),
        (3, "TWIN", 2014),
        (1, "Àlba", 2013),
        (9, "Àlba", 2016),
        (4, None, 2015),
    ]
    return frame(rows, "own_id int, name string, year int")


def test_spelling_variants_are_grouped_into_one_row(authority):
    expected = [(1, "alba", 2), (1, "former", 1), (2, "twin", 1), (3, "twin", 1)]
    assert_rows(names.count_name_spellings(authority, "code", "name"), expected)


def test_resolve_codes_fans_out_only_ambiguous_names(prices, known):
    assert_rows(
        names.resolve_codes(prices, known, "name").select("name", "code"),
        [
            (" alba", 1),
            ("TWIN", 2),
            ("TWIN", 3),
            ("Àlba", None),
            ("Àlba", None),
            (None, None),
        ],
    )


def test_unknown_and_null_names_are_unresolved(prices, known):
    assert_rows(
        names.find_unresolved_names(prices, known, "name", "year"),
        [("Àlba", 2, 2013, 2016), (None, 1, 2015, 2015)],
    )


def test_code_is_suggested_only_for_unique_match(frame, authority):
    # Synthetic misspellings: an accent, a combining accent with a no-break space, and a tab.
    expected = [
        ("Àlba", 1, 1),
        ("A\u0300lba\xa0", 1, 1),
        ("\ttwin", 2, None),
        ("Albany", 0, None),
        (None, 0, None),
    ]
    misspelt = frame([row[:1] for row in expected], "name string")
    assert_rows(
        names.with_suggested_code(misspelt, authority, "code", "name"), expected
    )


def test_names_with_multiple_codes_are_ambiguous(prices, known):
    assert_rows(
        names.find_ambiguous_names(prices, known, "name"),
        [(2, "twin", 2, 1), (3, "twin", 2, 1)],
    )


def test_id_alignment_counts_records_with_ambiguous_names_once(prices, known):
    assert_rows(
        names.id_alignment(prices, known, "name", "own_id", "code", by="year"),
        [(2013, 2, 1, 1), (2014, 1, 1, 1), (2015, 1, 0, 0), (2016, 1, 0, 0)],
    )
