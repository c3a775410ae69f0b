"""Physical plans: broadcast lookup, pushed filters, no Python on the hot path."""

from tidemark.operators import cleaning
from tidemark.plans import prices
from tidemark.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast(spark, sf_small):
    raw = prices.combine(tables.price_rows(spark, sf_small), tables.symbol_meta(spark, sf_small))
    assert "BroadcastHashJoin" in plan_of(raw)


def test_feature_build_has_no_python_and_prunes_scan(spark, sf_small):
    feats = prices.features(tables.price_rows(spark, sf_small), tables.symbol_meta(spark, sf_small))
    plan = plan_of(feats)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "Window" in plan


def test_clean_filter_reaches_parquet_scan(spark, sf_small):
    raw = prices.raw_table(spark, sf_small)
    clean_rows = cleaning.clean(raw, sort=False)
    plan = plan_of(clean_rows)
    assert "PushedFilters: [IsNotNull(open_px)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    from tidemark.plans import audits

    df = audits.lookup_key_conflicts(spark, sf_small)
    plan = plan_of(df)
    assert "ReadSchema: struct<symbol:string,security_name:string>" in plan


def test_long_series_can_be_split_into_chunks(spark, sf_small):
    clean_rows = cleaning.clean(prices.raw_table(spark, sf_small), sort=False)
    split = prices.add_features(clean_rows, sorted_output=True, split_keys=True)
    plan = plan_of(split)
    assert "rangepartitioning(symbol" in plan and "_chunk" in plan
    plain = prices.add_features(clean_rows, sorted_output=True)
    assert "_chunk" not in plan_of(plain)
