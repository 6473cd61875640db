"""Change-log jobs against their reference SQL, on the small tables and on the odd copy."""

import pytest
from rivulet.plans import changelog, reference_sql
from tests.compare import compare_with_sql, duck

JOBS = {
    "price_at_sale": changelog.price_at_sale,
    "daily_topic_volume": changelog.daily_topic_volume,
    "cdc_tombstones": changelog.cdc_tombstones,
    "cdc_latest_state": changelog.cdc_latest_state,
    "upsert_latest_state": changelog.upsert_latest_state,
    "decode_dead_letter": changelog.decode_dead_letter,
    "source_lake_reconcile": changelog.source_lake_reconcile,
    "cdc_capture": changelog.cdc_capture,
    "cdc_unwrap": changelog.cdc_unwrap,
    "topic_offset_summary": changelog.topic_offset_summary,
    "unknown_field_report": changelog.unknown_field_report,
    "replayed_records": changelog.replayed_records,
    "late_order_records": changelog.late_order_records,
    "product_version_history": changelog.product_version_history,
    "current_daily_metrics": changelog.current_daily_metrics,
    "daily_metrics_revisions": changelog.daily_metrics_revisions,
    "month_end_stock_value": changelog.month_end_stock_value,
}


def test_version_history_with_tiny_offset_buckets(spark, odd, monkeypatch):
    from rivulet.operators import cdc

    # Buckets of 16 offsets force most next-version links across buckets.
    monkeypatch.setattr(cdc, "OFFSET_BUCKET", 16)
    compare_with_sql(changelog.product_version_history(spark, odd), duck(odd), reference_sql.sql("product_version_history"))


def test_price_at_sale_with_coarse_and_fine_buckets(spark, odd, monkeypatch):
    from rivulet.operators import cdc

    for seconds in (60, 10**9):
        monkeypatch.setattr(cdc, "PRICE_BUCKET_SECONDS", seconds)
        compare_with_sql(changelog.price_at_sale(spark, odd), duck(odd), reference_sql.sql("price_at_sale"))
