"""The order readers restated as DuckDB SQL, for checking the Spark reports.

Each constant is a SQL template over one column, written ``{c}``; the test
suites run report SQL built from them over the same snapshot tables and compare
the result with the Spark report. They mirror :mod:`comanda.functions.parsing`
and :mod:`comanda.functions.fees` rule for rule.
"""

from __future__ import annotations

SIGNED_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
ISO_DATETIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}:?[0-9]{2})?"
DAY_FIRST = r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})"

# Trimmed text read as a signed decimal, half-even to 3 places, as decimal(18,3).
MONEY_SQL = (
    "(CASE WHEN regexp_full_match(trim({c}), '" + SIGNED_DECIMAL + "') "
    "THEN TRY_CAST(round_even(TRY_CAST(trim({c}) AS DECIMAL(38,20)), 3) AS DECIMAL(18,3)) END)"
)

# ISO date-time (offset ignored) or dd/MM/yyyy HH:mm, as a timestamp without zone.
ORDER_TIMESTAMP_SQL = (
    "COALESCE("
    "CASE WHEN regexp_full_match({c}, '" + ISO_DATETIME + "') THEN TRY_CAST("
    "regexp_extract({c}, '" + ISO_DATETIME + "', 1) || ' ' || regexp_extract({c}, '" + ISO_DATETIME + "', 2)"
    " AS TIMESTAMP) END, "
    "CASE WHEN regexp_full_match({c}, '" + DAY_FIRST + "') THEN TRY_CAST("
    "regexp_replace({c}, '" + DAY_FIRST + "', '\\3-\\2-\\1 \\4:00') AS TIMESTAMP) END)"
)

COMPLETED_SQL = "(lower(orden_completada) = 'completada')"


def money_sql(c: str) -> str:
    return MONEY_SQL.replace("{c}", c)


def order_timestamp_sql(c: str) -> str:
    return ORDER_TIMESTAMP_SQL.replace("{c}", c)


def _r(x: str) -> str:
    return f"CAST(round_even({x}, 3) AS DECIMAL(18,3))"


def fee_select_sql(m: str = "m", t: str = "t") -> str:
    """The 15 fee columns as a DuckDB select list over gross ``m`` and fee ``t``."""
    p = _r(f"{m} - {t}")
    gc, gw, gl = _r(f"{m} * 0.02"), _r(f"{m} * 0.015"), _r(f"{m} * 0.005")
    pc, pw, pl = _r(f"{t} * 0.02"), _r(f"{t} * 0.015"), _r(f"{t} * 0.005")
    vc, cut = _r(f"{p} * 0.02"), _r(f"{p} * 0.005")
    vtc = _r(f"{vc} + {cut}")
    vw, vl = _r(f"{p} * 0.015"), _r(f"{p} * 0.005")
    cols = {
        "gross_commission": gc,
        "gross_withholding": gw,
        "gross_local_tax": gl,
        "gross_net": _r(f"{m} - {gc} - {gw} - {gl}"),
        "platform_commission": pc,
        "platform_withholding": pw,
        "platform_local_tax": pl,
        "product_value": p,
        "vendor_commission": vc,
        "platform_cut": cut,
        "vendor_total_commission": vtc,
        "vendor_withholding": vw,
        "vendor_local_tax": vl,
        "vendor_net": _r(f"{p} - {vtc} - {vw} - {vl}"),
        "platform_net": _r(f"{t} - {pc} - {pw} - {pl} + {cut}"),
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in cols.items())


# Completed orders, exact repeats once, with typed amounts, times and the fee split.
COMPLETED_ORDERS_TYPED_SQL = f"""
SELECT *, {fee_select_sql()}
FROM (
  SELECT d.*, {money_sql('monto')} AS m, {money_sql('tasa')} AS t,
         {order_timestamp_sql('fecha_creacion')} AS created_at,
         CAST({order_timestamp_sql('fecha_creacion')} AS DATE) AS created_date
  FROM (SELECT DISTINCT * FROM ordenes WHERE {COMPLETED_SQL}) d
)
"""

# Sums of gross, fee and the 15 fee columns, with gross less fee, as decimal(28,3).
SETTLEMENT_SUMS_SQL = ", ".join(
    [
        "CAST(COALESCE(SUM(m), 0) AS DECIMAL(28,3)) AS gross",
        "CAST(COALESCE(SUM(t), 0) AS DECIMAL(28,3)) AS service_fee",
        "CAST(COALESCE(SUM(m), 0) - COALESCE(SUM(t), 0) AS DECIMAL(28,3)) AS gross_less_fee",
    ]
    + [
        f"CAST(COALESCE(SUM({c}), 0) AS DECIMAL(28,3)) AS {c}"
        for c in [
            "gross_commission", "gross_withholding", "gross_local_tax", "gross_net",
            "platform_commission", "platform_withholding", "platform_local_tax", "platform_net",
            "product_value", "vendor_commission", "platform_cut", "vendor_total_commission",
            "vendor_withholding", "vendor_local_tax", "vendor_net",
        ]
    ]
)
