"""Physical plans of the pipeline steps: no row-at-a-time Python, no all-pairs joins, no single-task windows,
and filters and column lists reach the feed scans."""

import contextlib
import io

import pytest

from telcoflow.config import RunConfig
from telcoflow.plans import payment, recharge, usage
from telcoflow.plans.inputs import Inputs
from telcoflow.session import work_folder
from telcoflow.sources import FolderSink
from tests.helpers import assert_same_bag


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    inp = Inputs.from_folder(spark, small_dir)
    cfg = RunConfig()
    u1 = usage.usage_enrich(inp.usage, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, cfg)
    r1 = recharge.recharge_enrich(inp.recharges, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, cfg)
    p1 = payment.payment_enrich(inp.payments, inp.subscribers, cfg)
    return {
        "usage_enriched": u1["enriched"],
        "usage_invalid": u1["invalid"],
        "usage_classified": usage.classify(u1["enriched"], inp.products, inp.bonus),
        "recharge_enriched": r1["enriched"],
        "recharge_labelled": recharge.label(r1["enriched"]),
        "payment_enriched": p1,
        "payment_resolved": payment.resolve(payment.mark_repeats(p1), inp.location_mtd, inp.location_mm, inp.cells, inp.products),
    }


@pytest.mark.parametrize("name", ["usage_enriched", "usage_invalid", "usage_classified", "recharge_enriched", "recharge_labelled", "payment_enriched", "payment_resolved"])
def test_no_slow_or_quadratic_operators(plans, name):
    text = plan_text(plans[name])
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert bad not in text, f"{name} plan has {bad}"


def test_invalid_rows_filter_reaches_the_scan(plans):
    text = plan_text(plans["usage_invalid"])
    assert "PushedFilters: [Or(Or(IsNull(timestamp),IsNull(a_party)),IsNull(account_delta))]" in text


def test_usage_is_published_without_moving_whole_records(spark, tiny_dir):
    """The hand-off carries all judgements, so its rows are told apart where they are read, as a full classification would."""
    inp, cfg, sink = Inputs.from_folder(spark, tiny_dir), RunConfig(), FolderSink(spark, work_folder(spark, "judged"))
    usage.usage_daily_run(inp, cfg, sink)
    enriched = sink.read("usage_enriched")
    judged = usage.classify_judged(enriched)
    assert "Exchange" not in plan_text(judged)
    columns = ["outcome", "reasons", "status", *usage.DUPLICATES]
    expected = usage.classify(enriched.drop("judged"), inp.products, inp.bonus).select(*columns).collect()
    assert {r.outcome for r in expected} == {"GOOD", "REJECT", "DUP"}
    assert_same_bag(judged.select(*columns).collect(), expected)


def test_narrow_lookups_read_few_columns(spark, small_dir):
    inp = Inputs.from_folder(spark, small_dir)
    extra = usage.enrichment(inp.usage.filter(usage.is_valid(inp.usage)), inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells)
    text = plan_text(extra)
    feed_scans = [line for line in text.splitlines() if "usage_records" in line and "ReadSchema" in line]
    assert feed_scans and all("callduration" not in line for line in feed_scans)
