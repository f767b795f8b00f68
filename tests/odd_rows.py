"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random

from tests.support import count_file_path, hour, make_access_log_record

_TITLES = [
    "First_Lanterns_of_the_floating_harbor",
    "%46irst+lanterns+of+the+floating+harbor",
    "Floating_harbors",
    "Harbor_harbor_HARBOR",
    "Harbor",
    "Harbour",
    "Harbr",
    "Lanterns_of_the_harbor",
    "Vorh%C3%BCle",
    "Vorh%c3%bcle",
    "Vorhüle",
    "Vorh%FCle",
    "%E3%83%A1%F0%9F%8F%AE",
    "50%_%28x%29",
    "a%+1%-0",
    'Say_"no",_\\_twice',
    "tab\there",
    "Main_Page",
    "The_was_systems",
    "NaN",
    "null",
    "0071",
    "",
]
_PROJECTS = ["qal", "qal", "qal", "qbu", "QAL", "", 'q,"x\\', "\tq"]
_BAD_LINES = [
    "",
    " ",
    "qal Cut",
    "qal\tTabs\t1\t1",
    "qal Spaces  1 1",
    "qal Fraction 3.0 1",
    "qal Power 1 1e3",
    "qal Padded 1\t 1",
    "qal Huge 9223372036854775808 1",
    "qal Digits ١ 1",
]


def _count_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for hour_offset in sorted(set(range(-3, 11 * 24)) - {30, 31, 100}):
        for _ in range(6):
            views = rng.choice(
                ["0", "1", "1", "+7", "007", "-2", "40", "40", "300", "9000"]
            )
            line = f"{rng.choice(_PROJECTS)} {rng.choice(_TITLES)} {views} {rng.getrandbits(34)}"
            lines.append((count_file_path(hour_offset), hour(hour_offset + 1.1), line))
        for title, scale in (("Harbor", 3), ("Main_Page", 5), ("Front_Porch", 5)):
            line = f"qal {title} {scale * (hour_offset // 24 % 4 + 1)} 10 extra"
            lines.append((count_file_path(hour_offset), hour(hour_offset + 1.1), line))
    lines += [(count_file_path(5), hour(6.1), line) for line in _BAD_LINES * 2]
    lines += [
        (count_file_path(5, "resent-1/"), hour(26), "qal Harbor 70000 1"),
        (count_file_path(5, "resent-2/"), hour(26), "qal Newcomer 80000 1"),
        (count_file_path(6), hour(90), "qal Same_path_again 5 1"),
        (count_file_path(7, "resent-1/"), hour(91), "all bad"),
        (count_file_path(30), hour(31), "only bad"),
        (count_file_path(8).removesuffix(".gz"), hour(9), "qal Plain 1 1"),
        (count_file_path(9) + ".tmp", hour(10), "qal Unfinished 1 1"),
        ("pagecounts-20230229-000000.gz", hour(10), "qal No_such_day 1 1"),
        ("20240301-000000/notes", hour(10), "qal Dated_folder 1 1"),
        ("../_hidden [x]/20240301-116199.gz", hour(12), "qal Odd_path 1 1"),
    ]
    return lines + lines[:20]


def _access_log(rng: random.Random) -> list[tuple]:
    # Cover the outage at hour 30 and the DST gap in the test session's time zone.
    outage_start = 30 * 3600
    dst_gap_start = (9 * 24 + 2) * 3600
    records = []
    for request_id in range(300):
        requested = rng.choice([outage_start, dst_gap_start]) + rng.randrange(
            -3600, 3600
        )
        received = requested + rng.choice([0, 1, 1, 1, -9000, 3599, 3600, 7200])
        title = rng.choice([*_TITLES, "Two words", "Line\nbreak", "A/b#c?d", "?x"])
        client = rng.choice(["a", "b", "", None])
        records.append(
            make_access_log_record(
                request_id,
                requested,
                title,
                client,
                received,
                size=rng.choice([None, 7]),
            )
        )
    records += [
        make_access_log_record(
            1000 + n,
            dst_gap_start + n / 2,
            client="robot",
            status=rng.choice([None, 200, 503]),
        )
        for n in range(70)
    ]
    records += [
        make_access_log_record(2000, None, received=outage_start),
        make_access_log_record(1000, dst_gap_start, received=dst_gap_start + 90_000),
    ]
    edge_case_urls = [
        None,
        "https://qal.encyclo.example/page/A",
        "http://a.b.encyclo.example/page/A",
    ]
    records += [
        (*make_access_log_record(3000 + n, outage_start)[:-1], url)
        for n, url in enumerate(edge_case_urls)
    ]
    return records + records[:10]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(1)
    titles = [
        "Harbor",
        "Harbor",
        "Harbour",
        "harbor",
        "Vorhüle",
        "メ🏮",
        "",
        "NaN",
        "tab\there",
    ]
    titles += [
        'Say_"no",_\\_twice',
        "Main_Page",
        "Front_Porch",
        "Floating_harbors",
        "Unread",
    ]
    touched_timestamps = [
        "20240310023000",
        "",
        None,
        "00000000000000",
        "20240101000060",
        "2024010100000 ",
    ]
    page_dump_rows = [
        (n, "qal", n // 12, title, n % 3 == 2, touched_timestamps[n % 6], n or None)
        for n, title in enumerate(titles)
    ]
    return {
        "count_lines": _count_lines(rng),
        "access_log": _access_log(rng),
        "page_dump": [*page_dump_rows, (-5, "", 0, "Harbor", False, None, 1)],
        "page_redirects": [
            (2, "harbor"),
            (3, "Harbor"),
            (4, None),
            (7, "NaN"),
            (10, "Front_Porch"),
            (12, "NaN"),
            (13, "Gone"),
            (99, "Harbor"),
        ],
        "project_codes": [
            ("qal", "qal", "encyclopedia", "Latn", -5),
            ("qbu", None, "books", None, None),
            ("", "qxx", "books", "Cyrl", 14),
            ("idle", "qxx", "books", "Latn", 1),
        ],
    }
