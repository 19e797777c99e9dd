"""How one order's money is split between vendor, platform, commissions and taxes.

With ``m`` the gross amount (service fee included), ``t`` the service fee and
``r()`` half-even rounding to 3 places, each deduction is rounded per order,
before it is subtracted or summed:

* on the gross: commission ``r(.02m)``, withholding ``r(.015m)``, local tax
  ``r(.005m)`` and what is left, ``gross_net``;
* on the service fee: the platform's commission and two withholdings;
* on the product value ``p = r(m - t)``: the vendor's commission, the platform's
  cut ``r(.005p)``, two withholdings and the vendor's payout ``vendor_net``;
* ``platform_net``: the service fee less its deductions, plus the platform's cut.

Rates are exact ``Decimal`` literals so the arithmetic stays decimal: a double
literal would turn every product into a floating-point number.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.parsing import MONEY_TYPE


@dataclass(frozen=True)
class FeeRates:
    """The commission and withholding rates; the defaults are the platform's standard rates."""

    commission: Decimal = Decimal("0.02")
    withholding: Decimal = Decimal("0.015")
    local_tax: Decimal = Decimal("0.005")
    platform_cut: Decimal = Decimal("0.005")


DEFAULT_RATES = FeeRates()

# The 15 per-order fee columns, in the order the fee table carries them.
FEE_COLUMNS = [
    "gross_commission",
    "gross_withholding",
    "gross_local_tax",
    "gross_net",
    "platform_commission",
    "platform_withholding",
    "platform_local_tax",
    "product_value",
    "vendor_commission",
    "platform_cut",
    "vendor_total_commission",
    "vendor_withholding",
    "vendor_local_tax",
    "vendor_net",
    "platform_net",
]

# The settlement's measure columns: gross, fee and their difference, then the fee
# columns with the platform's net placed just before the product value.
SETTLEMENT_MEASURES = [
    "gross",
    "service_fee",
    "gross_less_fee",
    "gross_commission",
    "gross_withholding",
    "gross_local_tax",
    "gross_net",
    "platform_commission",
    "platform_withholding",
    "platform_local_tax",
    "platform_net",
    "product_value",
    "vendor_commission",
    "platform_cut",
    "vendor_total_commission",
    "vendor_withholding",
    "vendor_local_tax",
    "vendor_net",
]


def _r(x: Column) -> Column:
    return F.bround(x, 3).try_cast(MONEY_TYPE)


def _rate(x: Column, rate: Decimal) -> Column:
    return _r(x * F.lit(rate))


def fee_columns(m: Column, t: Column, rates: FeeRates = DEFAULT_RATES) -> dict[str, Column]:
    """The 15 fee columns as expressions of gross ``m`` and service fee ``t`` (both decimal(18,3))."""
    gross_commission = _rate(m, rates.commission)
    gross_withholding = _rate(m, rates.withholding)
    gross_local_tax = _rate(m, rates.local_tax)
    platform_commission = _rate(t, rates.commission)
    platform_withholding = _rate(t, rates.withholding)
    platform_local_tax = _rate(t, rates.local_tax)
    p = _r(m - t)
    vendor_commission = _rate(p, rates.commission)
    platform_cut = _rate(p, rates.platform_cut)
    vendor_total_commission = _r(vendor_commission + platform_cut)
    vendor_withholding = _rate(p, rates.withholding)
    vendor_local_tax = _rate(p, rates.local_tax)
    return {
        "gross_commission": gross_commission,
        "gross_withholding": gross_withholding,
        "gross_local_tax": gross_local_tax,
        "gross_net": _r(m - gross_commission - gross_withholding - gross_local_tax),
        "platform_commission": platform_commission,
        "platform_withholding": platform_withholding,
        "platform_local_tax": platform_local_tax,
        "product_value": p,
        "vendor_commission": vendor_commission,
        "platform_cut": platform_cut,
        "vendor_total_commission": vendor_total_commission,
        "vendor_withholding": vendor_withholding,
        "vendor_local_tax": vendor_local_tax,
        "vendor_net": _r(p - vendor_total_commission - vendor_withholding - vendor_local_tax),
        "platform_net": _r(t - platform_commission - platform_withholding - platform_local_tax + platform_cut),
    }


def with_fees(df: DataFrame, gross: str = "monto_value", fee: str = "tasa_value",
              rates: FeeRates = DEFAULT_RATES) -> DataFrame:
    """Adds the 15 fee columns computed from typed gross and service-fee columns."""
    return df.withColumns(fee_columns(F.col(gross), F.col(fee), rates))
