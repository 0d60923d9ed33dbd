"""Small made-up extracts for the load tests: records with lineage, as zip archives or rows.

All names, keys and values are invented for the tests.
"""

from __future__ import annotations

import os
import zipfile

# archive -> list of members (name, records); a name ending in '/' is a directory entry.
# '10.zip' sorts before '2.zip' as text, so its copies of a key win.
ARCHIVES: dict[str, list[tuple[str, list[bytes]]]] = {
    "2.zip": [
        ("b.csv", [
            b'"1";"first in 2";"2062";"49";"10,00";"01";""',
            b'"5";"five";"2062";"49";"0,00";"";"SP"',
            b"",
            b'"12A";"bad key";"2062";"49";"1,00";"01";""',
            b'"7";"quoted; semi and \xe7";"3999";"10";"1.234,56";"05";""',
        ]),
    ],
    "10.zip": [
        ("a.EMPRECSV", [
            b'"00000001";"first in 10";"2062";"49";"20,00";"03";""',
            b'"3";"three"',
            b'"8";"line\nbreak";"1000";"5";"-5,00";"02";"  "',
        ]),
        ("docs/", []),
        ("notes.txt", [b"not a record at all", b""]),
    ],
    "3.ZIP": [
        ("c.csv", [
            b'"5";"five again";"2062";"49";"9,99";"01";""',
            b'"9";"nine";"2062";"49";"1000000,01";"05";""',
        ]),
    ],
    "4_empty.zip": [],
}


def write_extract(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, members in ARCHIVES.items():
        with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as zf:
            for member, recs in members:
                if member.endswith("/"):
                    zf.writestr(zipfile.ZipInfo(member), b"")
                else:
                    zf.writestr(member, b"".join(r + b"\n" for r in recs))
    with open(os.path.join(folder, "listing.txt"), "wb") as fh:
        fh.write(b"not an archive\n")
    return folder


def line_rows() -> list[tuple]:
    """(line_id, archive, member, member_index, record_no, raw) of every record, blank ones included."""
    rows, line_id = [], 0
    for archive, members in ARCHIVES.items():
        for index, (member, recs) in enumerate(members):
            for no, raw in enumerate(recs):
                rows.append((line_id, archive, member, index, no, raw))
                line_id += 1
    return rows


LINE_SCHEMA = "line_id long, archive string, member string, member_index int, record_no long, raw binary"


def lines_frame(spark):
    return spark.createDataFrame(line_rows(), LINE_SCHEMA)
