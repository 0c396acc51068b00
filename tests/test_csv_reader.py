"""Reading folders of feed CSV files with a strict header."""

from __future__ import annotations

import os
import tempfile

import pytest

from claimlake.layouts import CLAIMS

HEADER = ",".join(CLAIMS.columns)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_csv_folder_loads_into_staging(spark):
    # Files made up for the test: a later file resubmits one claim with a new status.
    import time

    from claimlake.plans import loads
    from claimlake.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "claims_2026_01.csv", HEADER + "\nC1,M1,P1,A1,99213,10.50,2026-01-02,pending\n"
           "C2,M2,P2,A2,99214,5,2026-01-03,approved\n")
    first = os.path.join(folder, "claims_2026_01.csv")
    os.utime(first, (time.time() - 3600, time.time() - 3600))
    _write(folder, "claims_2026_02.csv", HEADER + "\nC1,M1,P1,A1,99213,10.50,2026-01-02,approved\n")
    wh = Warehouse.create(spark)
    rows = {r.claim_id: r for r in loads.staging_load_from_csv(wh, spark, folder, CLAIMS, "2026-03-01").collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].claim_status == "approved" and rows["C2"].amount == 5.0
    wh.drop()
