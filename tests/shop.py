"""A small CSV source dataset and its expected star schema. All customer data is synthetic."""

from datetime import date, datetime
from pathlib import Path

from smeltery import schemas

LOAD_TIME = datetime(2026, 1, 1)

CSV_LINES = {
    schemas.CUSTOMERS: [
        "1,AW1, Jon,Yang ,m,M,2025-01-02",
        "1,AW1,Jonny,Yang,S,M,2025-03-01",
        "2,AW2,Ann,Lee,,,",
        "2,AW2,Anne,Lee,M,F,2025-01-01",
        "3,AW3,Kim,Roe, s ,x,2025-01-05",
        "4,AW4,Sam,Poe,D,,2025-01-06",
        ",AW9,No,Id,S,F,2025-01-07",
    ],
    schemas.DEMOGRAPHICS: [
        "NASAW1,1971-10-06,F",
        "nasAW2,2999-01-01, female ",
        "aw3,1995-05-05,",
    ],
    schemas.LOCATIONS: ["AW-1,DE", "AW-2 , germany", "A-W-3, France", "AW-8,usa"],
    schemas.PRODUCTS: [
        "10,BI-RB-BK-1,Road 1,100,R ,2011-07-01,2007-12-28",
        "11,BI-RB-BK-1,Road 1,120,r,2012-03-01 08:30:00,",
        "12,AC-HE-HL-2,Helmet,,S,2011-01-01,2011-06-30",
        "13,CO-PE-PD-3,Pedal,5,,2013-01-01,",
        "14,AC-HE-PD-3,Pedal,6,T,2014-01-01,",
    ],
    schemas.CATEGORIES: ["BI_RB,Bikes,Road Bikes,Yes", "AC_HE,Extras,Helmets,No"],
    schemas.SALES: [
        "SO1,BK-1,1,20110801,20110808,20110813,50,2,25",
        "SO2,HL-2,2,0,20110808,20110813,7,2,",
        "SO3,PD-3,3,32154,20140108,20140113,60,2,-25",
        "SO4,ZZ-9,99,,2010122,20140113,,1,10",
        "SO5,BK-1,one,,,,,,",
    ],
}

EXPECTED_CUSTOMERS = [
    (
        1,
        1,
        "AW1",
        "Jon",
        "Yang",
        "Germany",
        "Married",
        "Male",
        date(1971, 10, 6),
        date(2025, 1, 2),
    ),
    (2, 2, "AW2", "Ann", "Lee", "Germany", "n/a", "Female", None, None),
    (
        3,
        3,
        "AW3",
        "Kim",
        "Roe",
        " France",
        "Single",
        "N/A",
        date(1995, 5, 5),
        date(2025, 1, 5),
    ),
    (4, 4, "AW4", "Sam", "Poe", None, "n/a", "n/a", None, date(2025, 1, 6)),
]
_HELMET_CATEGORY = ("AC_HE", "Extras", "Helmets", "No")
EXPECTED_PRODUCTS = [
    (1, 12, "HL-2", "Helmet", *_HELMET_CATEGORY, 0, "Other sales", date(2011, 1, 1)),
    (
        2,
        11,
        "BK-1",
        "Road 1",
        "BI_RB",
        "Bikes",
        "Road Bikes",
        "Yes",
        120,
        "Road",
        date(2012, 3, 1),
    ),
    (3, 13, "PD-3", "Pedal", "CO_PE", None, None, None, 5, "N/A", date(2013, 1, 1)),
    (4, 14, "PD-3", "Pedal", *_HELMET_CATEGORY, 6, "Touring", date(2014, 1, 1)),
]
EXPECTED_FACT_SALES = [
    ("SO1", 2, 1, date(2011, 8, 1), date(2011, 8, 8), date(2011, 8, 13), 50, 2, 25),
    ("SO2", 1, 2, None, date(2011, 8, 8), date(2011, 8, 13), 7, 2, 3),
    ("SO3", 3, 3, None, date(2014, 1, 8), date(2014, 1, 13), 50, 2, 30),
    ("SO3", 4, 3, None, date(2014, 1, 8), date(2014, 1, 13), 50, 2, 30),
    ("SO4", None, None, None, None, date(2014, 1, 13), 10, 1, 10),
]


def write_csv(path: Path, lines: list[str], line_ending: str = "\n") -> None:
    """Write the lines to a CSV file after a placeholder header with a BOM."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_ending for line in ["\ufeffheader", *lines]).encode()
    )


def deliver(source_dir: Path) -> str:
    """Write one CSV file per source table with CRLF line endings and return the directory."""
    for table, lines in CSV_LINES.items():
        write_csv(source_dir / table / "export.csv", lines, "\r\n")
    return str(source_dir)
