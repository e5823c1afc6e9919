"""Edge-case rows for every raw table. All data, including the corrupted text, is synthetic."""

import json
from datetime import datetime

from tests.builders import (
    LATE,
    MIDDLE,
    NEWEST,
    OLD,
    cube_row,
    dimension,
    download_row,
    hpi_row,
    audit_log_row,
    cpi_row,
    rate_row,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " 07 ",
    'a "b", c;',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "#",
    "～",
    "\U0001f3e0",
]
_NUMERIC_STRINGS = [
    "1e2",
    "+.5E2",
    "55.",
    " 60 ",
    "1e999",
    "Infinity",
    "0x10",
    "1_0",
    "61\n",
    "\t62",
    "0",
    "-3",
]
_RISING_INDEX_VALUES = [100, 101, 103, 102, 104, 107, 105, 109, 111, 110]

_HOUSE_PRICES = [
    *[hpi_row(text, "00", OLD, _RISING_INDEX_VALUES) for text in EDGE_CASE_STRINGS],
    *[
        hpi_row("types", type_code, OLD, _RISING_INDEX_VALUES)
        for type_code in ("1234567890", " 1", "1\n", "١", "-1", None)
    ],
    hpi_row("types", "000000007", OLD, _RISING_INDEX_VALUES),
    hpi_row("spellings", "01", MIDDLE, _NUMERIC_STRINGS, _RISING_INDEX_VALUES),
    hpi_row("conflict", "01", OLD, [1] * 12),
    hpi_row("conflict", "1", LATE, [100, None, 90, 95, "..", 99]),
    hpi_row("conflict", "01", LATE, [101, 97, 89, None, "..", 99], [None] * 4 + [98]),
    hpi_row("withdrawn", "02", OLD, _RISING_INDEX_VALUES),
    hpi_row("withdrawn", "02", NEWEST, [".."] * 10),
    hpi_row("shortened", "02", MIDDLE, _RISING_INDEX_VALUES, _RISING_INDEX_VALUES),
    hpi_row(
        "shortened",
        "02",
        NEWEST,
        _RISING_INDEX_VALUES[:6],
        [None, *_RISING_INDEX_VALUES[1:5]],
    ),
    hpi_row("adjusted only", "03", NEWEST, [], _RISING_INDEX_VALUES),
    hpi_row("constant", "00", OLD, [0.1] * 20),
    hpi_row("two troughs", "00", OLD, [100, 100, 80, 100, 80, 90]),
    *[
        hpi_row("crowded", "00", LATE, [100 + i % 7, 120 - i % 11, ".."])
        for i in range(80)
    ],
    hpi_row("crowded", "00", OLD, [1, 1, 1]),
]

_MONTH_CODES = [" 90 ", "089", "100", "9" * 30, "90.0", "+91", "1"]
_CONSUMER_PRICES = [
    *[cpi_row("codes", code, OLD, [90, 92]) for code in _MONTH_CODES],
    cpi_row(None, None, OLD, [500, 500]),
    cpi_row(None, "", OLD, [70, 71]),
    *[cpi_row(None, None, LATE, [100 + i % 9, ".."]) for i in range(80)],
    cpi_row("zero", "01", MIDDLE, [0, 5, "..", 7, 8]),
    cpi_row("zero", "02", NEWEST, _NUMERIC_STRINGS[:10]),
]

_DATE_STRINGS = [
    "2019-02-30",
    "2019-3-4",
    "2019-03-04T0",
    "2019-03-04\n",
    " 2020-02-29 ",
    "0000-01-01",
    "1500-03-01",
]
_RATES = [
    *[
        rate_row("TEXT", "2020-01-02", "1", tenor_label=text, decimals=text)
        for text in EDGE_CASE_STRINGS
    ],
    *[
        rate_row("PLACES", "2020-01-02", "1", decimals=text)
        for text in ("+2", "-1", "2.0", "9" * 30)
    ],
    *[
        rate_row("NUMBERS", f"2020-03-{day:02}", text)
        for day, text in enumerate(_NUMERIC_STRINGS, 20)
    ],
    *[rate_row("DAYS", text, str(i)) for i, text in enumerate(_DATE_STRINGS)],
    rate_row("DAYS", "2999-12-31", "0"),
    rate_row("A.B", "2020-01-02", "1"),
    rate_row("A", "2020-01-03", "2", tenor_code="B.ON"),
    rate_row("", "2020-01-02", "0.0", tenor_code=""),
    rate_row("", "2020-01-03", "-0.0", tenor_code=""),
    *[
        rate_row("BACK", "2020-06-30", *version)
        for version in (("1", OLD), ("..", MIDDLE), ("1.0", LATE))
    ],
    *[rate_row("BACK", "2020-07-01", value, NEWEST) for value in ("3", None, "2")],
    rate_row("BACK", "2020-07-01", "0.5", OLD),
    rate_row("BACK", "2020-09-30", "4", OLD),
    rate_row("BACK", "2020-09-30", "", LATE),
]

_RESPONSE_BODIES = [
    ("hpi", "\ufeff"),
    ("hpi", "\r\n\n"),
    ("hpi", '"Region;Boligindeks 2019K4\n0;1'),
    ("hpi", "\ufeff\n\nRegion;Boligindeks 2019K4"),
    ("hpi", "\ufeff\ufeffRegion;Boligindeks 2019K4\n0;1\r"),
    (
        "hpi",
        'Region;Region;A  b 2019K4; 2019K4;A 2019K5;A 2019\n"a;""b""";x;"1.5";2;3;4\n \n"";;;;;\n"open;;;;;',
    ),
    (
        "hpi",
        'Region;Tid;X 2020K1\n5" pipe;2020K2;1\n"a"b;;2\n"a"";b;3\nlone\rreturn; 2019K1;4',
    ),
    ("cpi", "Maaned;KpiIndMnd 2019;KpiIndMnd 2019;region\n90;1;2;x\n90;1;2;x;y"),
    ("policy_rate", "date,TENOR;Tenor\n2020-01-02,a;b"),
    (
        "policy_rate",
        'Tenor;OBS_VALUE;date;Date;TENOR\n"One, week"; 1.5 ;2020-01-01; 2020-01-02;1W\n;;;x;',
    ),
    ("policy_rate", "Tid,TIME_PERIOD,OBS_VALUE\n2020,2020-01-02,1"),
    ("policy_rate", "TIME_PERIOD,Region\n1,2,3"),
    ("other", "a,b\n1,2"),
    (
        "hpi",
        "Boligtype;Tid;Tid;BOLIGINDEKS;;Maaned\n07;2019K4;x;1;2;3\n7;2019k3;2019K3;4;5;6\nx;2019K2;;7;8;9",
    ),
    ("cpi", "Region;Tid;A;A;B 2019K4\n1;2019;2;1;..\n1; 2020;1;1;1\n1;;1;1;1"),
]
_DOWNLOADS = [
    *[
        download_row(-i, dataset, body)
        for i, (dataset, body) in enumerate(_RESPONSE_BODIES, 1)
    ],
    download_row(-100, "hpi", "Region;Boligindeks 2019K4\n0;1", status=204),
    download_row(-101, "hpi", "Region;Boligindeks 2019K4\n0;1", status=None),
]

_VALID_DIMENSIONS = {
    "ContentsCode": dimension(["L"]),
    "Tid": dimension(["1991", "1992", "1993"]),
}
_VALID_CUBE_JSON = json.dumps(
    {"id": list(_VALID_DIMENSIONS), "dimension": _VALID_DIMENSIONS}
)
_INVALID_CUBE_JSON = [
    "",
    "null",
    "[]",
    '"{}"',
    "{}",
    "{'id': []}",
    _VALID_CUBE_JSON + "}",
    _VALID_CUBE_JSON + "]",
    _VALID_CUBE_JSON * 2,
]
_BAD_INDEXES = [
    {"a": 1.5},
    {"a": "1"},
    {"a": None},
    {"a": True},
    ["a", None],
    [["a"]],
    '["a"]',
]
_REGIONS = [str(1940 + i) for i in range(60)]
_CUBES = [
    cube_row(-1, text=f" \n{_VALID_CUBE_JSON}\n "),
    cube_row(-2, {}),
    cube_row(
        -3,
        {
            'a.b "c"': dimension(
                [7, "x", 7, ""], {"7": "SMALL", "x": None, "stray": "Total"}
            ),
            "TableContents": dimension(
                {"b": 5, "a": 5, "z": -1}, ["not", "an", "object"]
            ),
            "ÅR": dimension(["1993", "1992b", "1992a", " 1992"]),
            "Konsum": dimension(["TOTAL", "x", "0"]),
        },
        kind="cpi",
    ),
    cube_row(
        -4,
        {
            "RegionYear": dimension(
                _REGIONS, {"1999": "KVELSØ", "1993": "Kvelsø, Veldmark"}
            )
        },
    ),
    cube_row(-5, {"contents_region_year": dimension(_REGIONS, {"1999": "Tindheim"})}),
    cube_row(
        -6,
        text=json.dumps(
            {
                "id": '["Tid"]',
                "dimension": {"id": list(_VALID_DIMENSIONS), **_VALID_DIMENSIONS},
            }
        ),
    ),
    cube_row(-7, text=json.dumps({"id": ["Tid", "Gone"], "dimension": {"Tid": 3}})),
    cube_row(-8, {**_VALID_DIMENSIONS, "Null": None}),
    cube_row(-9, text=json.dumps({"id": ["Tid"], "dimension": []})),
    cube_row(-10, {"ContentsCode": dimension(["L"])}),
    cube_row(-11, {**_VALID_DIMENSIONS, "Empty": dimension({})}),
    *[cube_row(-i, text=text) for i, text in enumerate(_INVALID_CUBE_JSON, 20)],
    *[
        cube_row(-i, {**_VALID_DIMENSIONS, "Odd": dimension(index)})
        for i, index in enumerate(_BAD_INDEXES, 40)
    ],
]

_CELL_CODES = {
    -1: [
        ["L", "1991"],
        ["L", "1992"],
        ["L", "1992"],
        ["L", None],
        ["L"],
        ["L", "1993", "x"],
        [],
        None,
    ],
    -2: [[], [None], None],
    -3: [
        ["7", "a", "1992a", "0"],
        ["x", "z", "1993", "x"],
        ["", "b", " 1992", "0"],
        ["stray", "a", "1993", "0"],
    ],
    -5: [["1940"], ["1992"], ["1999"]],
    -7: [["1992", "x"]],
    -11: [["L", "1992", "x"], ["L", "1992", ""]],
}
_CELLS = [
    {"cube_id": cube_id, "member_codes": codes, "obs_value": _NUMERIC_STRINGS[i]}
    for cube_id, cells in _CELL_CODES.items()
    for i, codes in enumerate(cells)
]

_SELECTIONS = [
    (-1, [("Tid", "1991"), ("Tid", None)]),
    (-1, [("Tid", "from(1992)"), ("tid", "1991"), (None, "1991")]),
    (-1, [("Tid", "from()")]),
    (-1, [("Tid", "")]),
    (-1, [("Tid", "1991, 1992,1991,*")]),
    (-1, [("Tid", "from(1992")]),
    (-2, []),
    (-3, [('a.b "c"', "from(x)"), ("TableContents", "a")]),
    (-3, [('a.b "c"', "x,")]),
    (-3, [('a.b "c"', "from()")]),
    (-7, []),
    (-11, []),
]
_REQUESTS = [
    *[
        {"request_id": -i, "cube_id": cube_id, "selections": selections}
        for i, (cube_id, selections) in enumerate(_SELECTIONS, 1)
    ],
    {"request_id": -100, "cube_id": -1, "selections": [None]},
]

_FILE_NAMES = {
    -1: [
        "hpi_20240101_0000.csv",
        "cpi_20240101_0000.PARQUET",
        "hpi_20250101_0000.csv\n",
    ],
    -2: ["hpi_20240101_0000.parquet", "_20250101_0000.Csv"],
    -3: ["hpi_2024010_0000.csv", "20240101_0000.csv", "hpi_20240101_0000xcsv"],
    -4: [
        "hpi_20240101_0000.parquet",
        "hpi_20240201_0000.csv",
        "old_cpi_20240201_0000.csv",
    ],
}
_LISTING = [
    {
        "workspace_id": workspace_id,
        "file_name": name,
        "size_bytes": len(name),
        "modified_at": datetime(2024, 1, 1),
    }
    for workspace_id, names in _FILE_NAMES.items()
    for name in names
]

_ROW_COUNTS = [100, 110, 99, 88, 0, 0, 5, "7", 7.5, True, 30, 33, 2**62, 2**62 + 2**59]
_COMPLETE_VALIDATION = audit_log_row(0, "", 0, rows=5)["validation"]
_LOG = [
    *[
        audit_log_row(i - 100, "drift", i // 2, row_count)
        for i, row_count in enumerate(_ROW_COUNTS)
    ],
    *[
        audit_log_row(
            -1, "copies", 0, 1, output_files=[None, "a.parquet"], warnings=[None]
        )
    ]
    * 3,
    audit_log_row(
        -2,
        "trailing",
        0,
        validation=_COMPLETE_VALIDATION + " x",
        output_files=[None, "a.PARQUET"],
    ),
    audit_log_row(-3, "cut", 0, validation=_COMPLETE_VALIDATION[:-1]),
    audit_log_row(-4, "listed", 0, validation=f"[{_COMPLETE_VALIDATION}]"),
    audit_log_row(-20, "fact_hpi_long", 0),
    audit_log_row(-19, "analysis_ready_quarterly", 0),
    audit_log_row(-18, "fact_cpi_quarterly", 0),
    audit_log_row(-17, "analysis_ready_quarterly", 0),
    audit_log_row(-30, "fact_policy_rate", 1, tag=LATE),
    audit_log_row(-31, "analysis_ready_quarterly", 2),
]

ROWS = {
    "hpi_wide": _HOUSE_PRICES,
    "cpi_wide": _CONSUMER_PRICES,
    "rate_feed": _RATES,
    "feed_downloads": _DOWNLOADS,
    "cube_documents": _CUBES,
    "cube_cells": _CELLS,
    "cube_requests": _REQUESTS,
    "raw_listing": _LISTING,
    "run_log": _LOG,
}
