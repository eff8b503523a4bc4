"""Run parameters that the pipelines stamp on every row or use as rules."""

from __future__ import annotations

import dataclasses
import datetime as _dt


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Constants of one processing run.

    The defaults are example values; a deployment passes its own brand, site
    names, fee labels, load user and job id.  ``run_ts`` is the load time stamped on
    published rows; it defaults to a fixed value so reruns are reproducible.
    """

    brand: str = "BRAND"
    usage_site: str = "REGULER/CHG"
    recharge_site: str = "REGULER/RCG"
    payment_site: str = "REGULER/PAYR"
    load_user: str = "telcoflow"
    load_ts: str = "2026-12-01 00:00:00"
    job_id: str = "1"
    # Offer id whose real offer is carried in future_string_1 of the payment feed.
    special_plan: str = "PKSPECIAL1"
    # The four product labels given to listed transfer-fee rows (level 1 to 4),
    # and the offer name and load date stamped on fee-mart rows.
    fee_labels: tuple[str, str, str, str] = (
        "Digital Services",
        "Transfer Pulsa",
        "Transfer Fee",
        "TPFEE",
    )
    fee_offer_name: str = "CONSUMER"
    fee_load_date: str = "20261201"
    fee_brand: str = "BRAND"
    fee_cust_type: str = "B2C"
    fee_cust_subtype: str = "NON HVC"
    # Day used by monthly history filters and reports.
    run_date: _dt.date = _dt.date(2026, 12, 10)
