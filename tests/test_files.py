"""Tests for the file readers. All file contents are synthetic, and many are intentionally malformed."""

import json
from dataclasses import replace

import pytest

from tests.compare import assert_rows
from tierlake.sources.files import SOURCES, source_names
from tierlake.sources.lake import LIVE
from tierlake.streaming import ingest
from tierlake.streaming.arrivals import read_text_stream


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(source: str, *contents: str):
        (tmp_path / source).mkdir()
        for index, content in enumerate(contents):
            (tmp_path / source / f"{index}.txt").write_text(content, encoding="utf-8")
        return SOURCES[source].read(spark, str(tmp_path))

    return write_and_read


def test_csv_skips_each_header_and_maps_columns_by_position(read):
    df = read(
        "income",
        'Any,Codi_Districte\n2013,1,Vella,4,"Sant Pere, ""la"" Ribera",22,"91.2"\n',
        "rfd_raw,neigh_code,data_year\r\n2014,99,No consta,99, Àrea ,1,-\r\n",
    )
    assert_rows(
        df,
        [
            (2013, 1, "Vella", 4, 'Sant Pere, "la" Ribera', 22, "91.2"),
            (2014, 99, "No consta", 99, " Àrea ", 1, "-"),
        ],
    )


def test_malformed_csv_field_nulls_only_that_field(read):
    lines = [
        "header",
        "2013,n/a,a,1.5,b,99999999999,7",
        "",
        "  ",
        "2014,2",
        '2015,3,"",4,,5,6,extra',
        ",,,",
    ]
    assert_rows(
        read("income", "\n".join(lines)),
        [
            (2013, None, "a", None, "b", None, "7"),
            (2014, 2, None, None, None, None, None),
            (2015, 3, None, 4, None, 5, "6"),
            (None,) * 7,
        ],
    )


def test_json_array_keys_match_exactly_after_unescaping(read):
    records = [
        {
            "Any": 2015,
            "Codi_Barri": 2**40,
            "Població": 7,
            "Superfície (ha)": 3,
            "other": {"Any": 1},
        },
        {
            "any": 2015,
            "Codi_Barri": "5",
            "Poblacio": 7,
            "Superfície (ha)": "2.5",
            "Densitat neta (hab/ha)": 1.5,
        },
    ]
    df = read("density", json.dumps(records, indent=2), "[]", " \n")
    assert_rows(
        df.select("data_year", "neigh_code", "population", "surface", "density_net"),
        [(2015, 2**40, 7, 3.0, None), (None, None, None, None, 1.5)],
    )


def test_truncated_json_array_yields_one_null_row(read):
    text = json.dumps(
        [{"Any": 2015, "Nom_Barri": "à"}, {"Any": "2016", "x": [1], "Codi_Barri": 12}],
        indent=1,
    )
    fragments = [text[:length] for length in range(1, len(text))]
    assert_rows(read("density", *fragments), [(None,) * 9] * len(fragments))


def test_json_array_with_trailing_text_yields_one_null_row(read):
    assert_rows(
        read("density", '[{"Any": 1}]\n[{"Any": 2}]', '[{"Any": 3}] junk'),
        [(None,) * 9] * 2,
    )


def test_json_array_tolerates_byte_order_mark_and_null_elements(read):
    df = read("density", '\ufeff[{"Any": 1}]', '[{"Any": 2}, null, {"Any": 3}]')
    assert_rows(df.select("data_year"), [(1,), (2,), (3,)])


INVALID_ELEMENTS = [
    "5",
    "true",
    '"text"',
    '""',
    "null",
    '[{"Any": 9, "year": 9}]',
    r'"{\"Any\": 9, \"year\": 9}"',
]


def test_json_array_skips_only_non_object_elements(read):
    template = (
        '[%s, {"Any": 1, "Nom_Barri": "{a"}, %s, {}, {"Any": "2", "Codi_Barri": 3}]'
    )
    df = read(
        "density", *(template % (element, element) for element in INVALID_ELEMENTS)
    )
    expected = [(1, "{a", None), (None, None, None), (None, None, 3)]
    assert_rows(
        df.select("data_year", "neigh_name", "neigh_code"),
        expected * len(INVALID_ELEMENTS),
    )


def test_price_history_with_non_object_element_preserves_length_and_prices(
    spark, read, lake, tmp_path
):
    template = '{"info": [{"year": 2013, "PerMeter": 2}, %s, {"year": 2014, "PerMeter": 0.1}], "neigh_name ": "{a"}'
    df = read("price", "\n".join(template % element for element in INVALID_ELEMENTS))
    history = [
        {"data_year": 2013, "per_meter": 2.0},
        None,
        {"data_year": 2014, "per_meter": 0.1},
    ]
    assert_rows(
        df.select("neigh_name", "info"), [("{a", history)] * len(INVALID_ELEMENTS)
    )

    ingest.land_prices(
        lake, read_text_stream(spark, str(tmp_path / "price"))
    ).awaitTermination()
    ingest.format_prices(lake).awaitTermination()
    assert_rows(
        lake.read(LIVE, "price"),
        [("{a", 2013, 2.0), ("{a", 2014, 0.1)] * len(INVALID_ELEMENTS),
    )


def test_json_lines_preserve_nested_history(read):
    records = [
        {
            "_id": 1,
            "neigh_name ": "A",
            "info": [{"year": 2013, "PerMeter": 2, "Amount": 9}, None],
        },
        {
            "_id": "2",
            "neigh_name": "B",
            "info": [{"year": "2013", "PerMeter": 2.5}],
            "district_id": 3,
        },
    ]
    assert_rows(
        read("price", "\n \n".join(map(json.dumps, records))),
        [
            (1, "A", None, None, [{"data_year": 2013, "per_meter": 2.0}, None]),
            (None, None, 3, None, [{"data_year": None, "per_meter": 2.5}]),
        ],
    )


def test_malformed_json_line_yields_one_null_row(read):
    text = json.dumps(
        {
            "_id": 1,
            "neigh_name ": "A",
            "info": [{"year": "2013", "PerMeter": 2.5}],
            "district_id": 3,
        }
    )
    lines = [text[:length] for length in range(1, len(text))]
    lines += [
        "<html>",
        text + " junk",
        text + text,
        f"{text},{text}]",
        text + "]",
        text + "}",
        f"{text},{text}",
    ]
    lines += [text.replace('"', "'")]
    assert_rows(read("price", "\n".join(lines)), [(None,) * 5] * len(lines))


def test_unknown_sources_and_formats_are_rejected():
    assert source_names("all") == ["income", "density", "price"]
    with pytest.raises(ValueError, match="rents"):
        source_names("rents")
    with pytest.raises(ValueError, match="xml"):
        replace(SOURCES["income"], file_format="xml")
