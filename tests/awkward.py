"""Synthetic edge-case rows for each source table."""

from datetime import date, datetime

from smeltery import schemas

MAX_BIGINT = 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LEAP_DAY = date(2024, 2, 29)
LEAP_DAY_NOON = datetime(2024, 2, 29, 12)
EXTRACTED_AT = datetime(2026, 2, 1, 6)
AT_WAIT_LIMIT = datetime(2026, 2, 8, 6)
PAST_WAIT_LIMIT = datetime(2026, 2, 8, 6, 0, 1)


def _make_file_lines(path: str, *lines: str) -> list[tuple]:
    return [
        (path, line_number, text)
        for line_number, text in enumerate(["header", *lines], start=1)
    ]


ROWS = {
    schemas.CUSTOMERS: [
        (None,) * 7,
        (MAX_BIGINT, "X1", " Zoë ", "O'Neil", " s", "f ", LEAP_DAY),
        (MAX_BIGINT, "X1", " Zoë ", "O'Neil", " s", "f ", LEAP_DAY),
        (MAX_BIGINT, "x1 ", "～", "O'Neil", "M", "Male", LEAP_DAY),
        (-MAX_BIGINT, "x1  ", "ZOE", "o'neil", "\tS", None, None),
        (-MAX_BIGINT, "X2", "Later", "Record", "S", "F", date(1, 1, 1)),
        (0, "", "", "   ", "", " ", date(9999, 12, 31)),
        (1, "  ", "\U0001f600", " \tTab", "Single", "m", LEAP_DAY),
        (1, "  ", "～", "\xa0Space", "Single", "m", LEAP_DAY),
        (2, "X2", "Z\U0001f600", "O'NEIL", None, "x", LEAP_DAY),
    ],
    schemas.DEMOGRAPHICS: [
        (None,) * 3,
        ("nasX1", LEAP_DAY, " female "),
        ("nasX1", LEAP_DAY, " female "),
        ("X1 ", date(1991, 1, 1), "M\r"),
        ("NASX2", LEAP_DAY, "MALE"),
        ("NAS", date(2026, 1, 1), ""),
        ("NASNASX1", date(2026, 1, 2), "F"),
        (" NASX1", date(1990, 12, 31), None),
    ],
    schemas.LOCATIONS: [
        (None, None),
        ("-X--1-", " usa "),
        ("x-1", "   "),
        ("X–1", "DE"),
        ("-", "germany\r"),
    ],
    schemas.CATEGORIES: [
        (None,) * 4,
        ("zz_zz ", "  ", " Odd", None),
        ("zz_zz ", "  ", " Odd", None),
        ("", None, "Keyless", "\tYes"),
    ],
    schemas.PRODUCTS: [
        (None,) * 7,
        (None, None, None, None, None, LEAP_DAY_NOON, None),
        (MAX_BIGINT, "ZZ-ZZ-P1", " Odd", None, "t ", LEAP_DAY_NOON, LEAP_DAY_NOON),
        (MAX_BIGINT, "ZZ-ZZ-P1", " Odd", 0, "t ", LEAP_DAY_NOON, None),
        (-1, "zz-zz-p1  ", "Odd", -5, "Road", datetime(2024, 2, 29, 13), None),
        (-2, "ZZ_ZZ_P1", "Twin", 7, None, datetime(2024, 2, 29), None),
        (-3, "ZZ-ZZ-P1", "Undated", 3, "M", None, datetime(2000, 1, 1)),
        (-4, "ZZ-ZZ", "Short", INT_MAX, "s", datetime(9999, 12, 31, 23, 59, 59), None),
        (-5, "", "", INT_MIN, "", datetime(1582, 10, 10), None),
    ],
    schemas.SALES: [
        (None,) * 9,
        ("Z1", "p1 ", MAX_BIGINT, 20240229, 20240228, 20230229, 60, 2, -25),
        ("Z1", "p1 ", MAX_BIGINT, 20240229, 20240228, 20230229, 60, 2, -25),
        ("z1 ", "P1", -MAX_BIGINT, 20240228, 20240431, 20241301, -7, 2, None),
        ("Z2", "", 0, 15821010, 99991231, 10000101, INT_MIN, -1, 0),
        ("Z2", " P1", 1, 19000229, 20000229, 9991231, INT_MAX, 1000, INT_MIN),
        ("", "P1", 3, -2010122, INT_MAX, INT_MIN, 50, 0, None),
        ("Z3", "P1", 4, 20240100, 20240001, 0, None, None, 5),
    ],
    schemas.CUSTOMER_FEED: [
        (*(None,) * 7, EXTRACTED_AT),
        (MAX_BIGINT, "x1", "zoë", "O'NEIL ", "S", "F", None, EXTRACTED_AT),
        (MAX_BIGINT, "X1", "Zoë", "O'Neil", "M", "F", LEAP_DAY, EXTRACTED_AT),
        (MAX_BIGINT, "X1", "Zoë", "O'Neil", "s", "f", LEAP_DAY, AT_WAIT_LIMIT),
        (0, *(None,) * 6, EXTRACTED_AT),
        (3, None, "No", "Number", "S", "M", None, AT_WAIT_LIMIT),
        (3, "X3", "Has", "Number", "S", "M", LEAP_DAY, AT_WAIT_LIMIT),
        (5, None, "Too", "Late", None, None, LEAP_DAY, PAST_WAIT_LIMIT),
    ],
    schemas.PRODUCT_FEED: [
        (*(None,) * 7, EXTRACTED_AT),
        (MAX_BIGINT, "YY-YY-P2", "Moved", 1, "R", LEAP_DAY_NOON, None, AT_WAIT_LIMIT),
        (MAX_BIGINT, "ZZ-ZZ-P1", "Stale", 1, "R", LEAP_DAY_NOON, None, EXTRACTED_AT),
        (
            -6,
            "ZZ-ZZ-P1",
            "Back-dated",
            None,
            "R",
            datetime(2020, 1, 1),
            None,
            EXTRACTED_AT,
        ),
        (
            -6,
            "ZZ-ZZ-P1",
            "Back-dated",
            0,
            "R",
            datetime(2020, 1, 1),
            None,
            EXTRACTED_AT,
        ),
        (-7, None, "Keyless", 1, "R", datetime(2025, 1, 1), None, EXTRACTED_AT),
    ],
    schemas.SALES_FEED: [
        (*(None,) * 9, EXTRACTED_AT),
        (*(None,) * 9, EXTRACTED_AT),
        ("z1", "P1", 3, 20260201, 20260201, 20260201, 5, 1, 5, EXTRACTED_AT),
        ("Z1 ", "P1", 3, 20260202, 0, 20260201, 5, 1, 5, AT_WAIT_LIMIT),
        ("Z1 ", "P1", 3, 20260202, 0, 20260201, 5, 1, 5, AT_WAIT_LIMIT),
        ("Z4", "P1", 5, 20260230, None, None, INT_MAX, 1000, INT_MAX, EXTRACTED_AT),
    ],
    schemas.CSV_LINES: [
        *_make_file_lines(
            "crm_cust_info/awkward.csv",
            ",,,,,,",
            '+007, k ,"q",' + "\U0001f600" * 50 + ",\r,\t,2024-02-29\r",
            f"-{MAX_BIGINT + 1},k,a,b,S,F,0001-01-01",
            f"{MAX_BIGINT + 1},k,a,b,S,F,2024-01-01",
            "1,k," + "é" * 51 + ",b,S,F,2023-02-29",
            "1,k,a,b,S,F,2023-02-29",
            "1,k,a,b,S,F,2023-04-31",
            "1,k,a,b,S,F,2023-1-01",
            "1,k,a,b,S,F,2023-01-01\r\r",
            " 1,k,a,b,S,F,2023-01-01",
            "١,k,a,b,S,F,2023-01-01",
            "-,k,a,b,S,F,2023-01-01",
            "\r",
        ),
        *_make_file_lines(
            "crm_prd_info/deep/awkward.csv",
            "1,AA-BB-C,n,-2147483648,M,2024-02-29 23:59:59,2024-01-31",
            "1,AA-BB-C,n,00000000000000000000007,M,,",
            "1,AA-BB-C,n,2147483648,M,,",
            "1,AA-BB-C,n,1.0,M,,",
            "1,AA-BB-C,n,1,M,2024-01-01 24:00:00,",
            "1,AA-BB-C,n,1,M,2024-01-01T10:00:00,",
            "1,AA-BB-C,n,1,M,,2024-01-01 10:00:60",
            "1,AA-BB-C,n,1,M,,2024-02-30 10:00:00",
        ),
        *_make_file_lines(
            "erp_loc_a101/edge.csv", f"k,{'x' * 50}\r", f"k,{'x' * 50}\r\r", '"a,b",c'
        ),
        *_make_file_lines("erp_loc_a101/garbled.csv", "k,DE", *[""] * 11),
        *_make_file_lines("erp_cust_az12/bare.csv"),
        *_make_file_lines("erp_cust_az12", "k,2000-01-01,F"),
        *_make_file_lines("erp_cust_az12_old/1.csv", "k,2000-01-01,F"),
        *_make_file_lines("ERP_CUST_AZ12/1.csv", "k,2000-01-01,F"),
    ],
}
