"""Settlement reports against their SQL restatements, on the small and the odd snapshots."""

from __future__ import annotations

from datetime import date

import pytest

from comanda import jobs
from comanda.sources.tables import read_table

AS_OF = date(2024, 11, 15)
PARAMS = {"as_of": "DATE '2024-11-15'"}


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_empty_month_gives_no_rows_and_writes_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    got = jobs.monthly_vendor_settlement(spark, small_dir, as_of=date(2030, 1, 1), output_dir=out)
    assert got.count() == 0
    assert "gross_less_fee" in got.columns
    assert not list((tmp_path / "store").glob("period=*"))
