import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.llm.corpus import table, with_conflicting_columns
from voltmart.llm.addresses import extract_domain, extract_host, extract_path_segments
from voltmart.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def hour(number):
    return None if number is None else datetime(2024, 1, 1) + timedelta(hours=number)


def make_intervals_df(spark, entries):
    return build_validity_intervals(
        table(
            spark,
            [(*entry[:3], *map(hour, entry[3:])) for entry in entries],
            ENTRY_SCHEMA,
        )
    )


def make_captures_df(spark, rows):
    return table(
        spark,
        [
            (page_id, url, hour(fetch_hour))
            for page_id, (url, fetch_hour) in enumerate(rows)
        ],
        CAPTURE_SCHEMA,
    )


def test_extracts_host_domain_and_path_segments(spark):
    expected = {
        " HTTPS://me:x@WWW.Shop.co.uk.:8080/a//b/../%63/./?q=/z#f": (
            "www.shop.co.uk",
            "shop.co.uk",
            ["a", "c"],
        ),
        "good.example@bad.example/100%/a+b": (
            "bad.example",
            "bad.example",
            ["100%", "a+b"],
        ),
        "http://bad.example\\@good.example": (
            "bad.example",
            "bad.example",
            ["@good.example"],
        ),
        "http://[::1]:80/..": ("[::1]", "[::1]", []),
        "": (None, None, []),
        None: (None, None, None),
    }
    url_col = col("url")
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    parsed_rows = urls_df.select(
        url_col,
        extract_host(url_col),
        extract_domain(extract_host(url_col)),
        extract_path_segments(url_col),
    ).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("spam", "*.A.com/", "Block", 0, None)] * 2,
        ("spam", "a.com", "remove", 5, None),
        ("spam", "a.com", "allow", 100, None),
        ("spam", "a.com", "block", 100, 110),
        ("spam", "a.com", "block", 100, 120),
        ("spam", "a.com", "allow", 300, None),
        (None, "a.com/x", "block", 7, 7),
        (None, "a.com/y", "block", 7, None),
        *[
            ("spam", None, "block", 1, None),
            ("spam", "a.com", None, 2, None),
            ("spam", "a.com", "block", None, None),
        ],
    ]
    assert sorted(
        map(tuple, make_intervals_df(spark, entries).collect()), key=lambda row: row[3]
    ) == [
        ("spam", "a.com", "block", hour(0), hour(5)),
        (None, "a.com/y", "block", hour(7), None),
        ("spam", "a.com", "block", hour(100), hour(120)),
        ("spam", "a.com", "allow", hour(300), None),
    ]


def test_verdicts_match_replay_of_list_entries(spark):
    rng = random.Random(0)

    def random_url():
        return rng.choice(["a.com", "w.a.com", "x.w.a.com", "ba.com"]) + rng.choice(
            ["", "/p", "/p/q", "/pq"]
        )

    entries = []
    for _ in range(150):
        start = rng.randrange(200)
        end = rng.choice([None, start + 3, start + 30])
        entries.append(
            (
                rng.choice("LM"),
                random_url(),
                rng.choice([*ACTIONS, "remove"]),
                start,
                end,
            )
        )
    rows = [(random_url(), rng.randrange(-5, 220)) for _ in range(1000)]

    def compute_expected_verdict(url, fetch_hour):
        state = {}
        for list_name, rule, action, start, end in sorted(
            entries, key=lambda x: (x[3], ACTIONS.index(x[2]), x[4] or 999)
        ):
            if start <= fetch_hour:
                state[list_name, rule] = (
                    action if fetch_hour < (end or 999) else "remove"
                )
        host, *path = url.split("/")
        matching_rules = [(0, 0, "unlist")]
        for (_, rule), action in state.items():
            domain, *prefix = rule.split("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and path[: len(prefix)] == prefix
            ):
                matching_rules.append((len(domain), len(prefix), action))
        return f"{max(matching_rules)[2]}ed"

    classified_rows = sorted(
        classify_captures(
            make_captures_df(spark, rows), make_intervals_df(spark, entries)
        ).collect()
    )
    assert [row.verdict for row in classified_rows] == [
        compute_expected_verdict(*row) for row in rows
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_url = "https://" + "w." * 2000 + "a.com" + "/deep" * 2000
    rows = [
        (None, 1),
        ("", 1),
        ("a.com", None),
        ("a.com", 1),
        ("a.com", 1),
        (long_url, 1),
    ]
    intervals_df = make_intervals_df(spark, [("spam", "a.com", "block", 0, None)])
    classified_rows = sorted(
        classify_captures(
            with_conflicting_columns(
                make_captures_df(spark, rows), "verdict", "day", "action"
            ),
            intervals_df,
        ).collect()
    )
    assert [(row.verdict, row.rule) for row in classified_rows] == [
        ("unknown", None)
    ] * 3 + [("blocked", "a.com")] * 3
    assert {(row.day, row.action) for row in classified_rows} == {("mine", "mine")}


def test_empty_input(spark):
    assert (
        classify_captures(
            make_captures_df(spark, []),
            make_intervals_df(spark, [("spam", "a.com", "block", 0, None)]),
        ).collect()
        == []
    )
    assert (
        classify_captures(
            make_captures_df(spark, [("a.com", 1)]), make_intervals_df(spark, [])
        )
        .first()
        .verdict
        == "unlisted"
    )
