"""Tests for CSV lookup tables. The edge-case strings and invalid files are synthetic."""

import pytest

from revmatch.sources import lookups
from tests.support import collect_sorted_rows, table

EVENT_TYPES_CSV = (
    "event_name,description,funnel_stage,funnel_order\r\npage_view,,top,1\r\n"
)
TRAFFIC_SOURCES_HEADER = "traffic_source,channel_type,is_paid\n"


def load(spark, lookup_dir, store, traffic_sources_csv):
    (lookup_dir / "dim_event_types.csv").write_text(EVENT_TYPES_CSV, newline="")
    (lookup_dir / "dim_traffic_sources.csv").write_text(traffic_sources_csv, newline="")
    return lookups.load_lookups(spark, str(lookup_dir), store)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "two\nlines",
        "cr\r\nlf",
        "\r",
        " pad ",
        "\\",
        'end\\"',
    ]
    texts += ["été 📉", "#note", "null", "\\N", "", None]
    rows = [(f" key {n}", text, text, n) for n, text in enumerate(texts)] + [
        ("#", "", None, -1)
    ]
    path = str(tmp_path / "types.csv")
    lookups.write_lookup_csv(table(spark, "dim_event_types", rows), path)
    assert collect_sorted_rows(
        lookups.read_lookup_csv(spark, path, "dim_event_types")
    ) == sorted(rows)


def test_load_overwrites_existing_lookups(spark, tmp_path, store):
    load(spark, tmp_path, store, TRAFFIC_SOURCES_HEADER + "google,search,true\n")
    load(spark, tmp_path, store, TRAFFIC_SOURCES_HEADER + "poster,print,\n")
    assert collect_sorted_rows(store.read("dim_traffic_sources")) == [
        ("poster", "print", None)
    ]
    assert collect_sorted_rows(store.read("dim_event_types")) == [
        ("page_view", None, "top", 1)
    ]


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (TRAFFIC_SOURCES_HEADER + "a,search,true\na,video,true\n", "2 row"),
        (TRAFFIC_SOURCES_HEADER + ",search,true\n", "traffic_source = None"),
        (TRAFFIC_SOURCES_HEADER + "a,search,maybe\n", "MALFORMED"),
        (
            "channel_type,traffic_source,is_paid\nsearch,a,true\n",
            "CSV header does not conform",
        ),
    ],
)
def test_invalid_file_leaves_existing_lookups_unchanged(
    spark, tmp_path, store, faulty, message
):
    load(spark, tmp_path, store, TRAFFIC_SOURCES_HEADER + "google,search,true\n")
    with pytest.raises(Exception, match=message):
        load(spark, tmp_path, store, faulty)
    assert collect_sorted_rows(store.read("dim_traffic_sources")) == [
        ("google", "search", True)
    ]
