"""Files in the Japanese Windows code page, made up for the tests, against the rows they must give."""

from __future__ import annotations

import os
from rxcycle.sources.claims import read_claim_files


def put(root: str, name: str, *lines: str) -> str:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write("".join(line + "\r\n" for line in lines).encode("cp932"))
    return path


def rows(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=repr)


def test_claim_files_of_many_pharmacies_keep_field_positions(spark, scratch):
    line = ",".join(["IY", *["1"] * 12])
    put(scratch, "1340000001/2018-01/tokyo/b0/CLAIMS.CYO", line + ",,x,,y,,", line)
    put(scratch, "1340000002/2018-02/national/b0/CLAIMS.CYO", line + ",,,")
    read = read_claim_files(spark, scratch).select("pharmacy_code", "payer", "line_no", "rest")
    assert rows(read) == [("1340000001", "tokyo", 1, ",x,,y"), ("1340000001", "tokyo", 2, None),
                          ("1340000002", "national", 1, None)]
