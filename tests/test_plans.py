"""Physical plans: filters and column pruning reach the Parquet scan; hot keys reduce map-side."""

import io
from contextlib import redirect_stdout

from quarry.plans import history, ledger, market


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scan_sections(text):
    """The detail sections of the plan's Parquet scans."""
    sections = [s.strip() for s in text.split("\n\n")]
    return [s for s in sections if s.startswith("(") and "Scan parquet" in s.split("\n")[0]]


def test_page_filters_are_pushed_to_the_scan(spark, data_dir):
    text = plan_text(market.market_quotes_typed(spark, f"{data_dir}/sf0.001"))
    (scan,) = scan_sections(text)
    assert "LessThan(status,400)" in scan and "IsNotNull(html)" in scan


def test_unused_columns_are_not_read(spark, data_dir):
    text = plan_text(market.trading_hours_snapshots(spark, f"{data_dir}/sf0.001"))
    (scan,) = scan_sections(text)
    assert "html" not in scan.split("ReadSchema:")[1]
    assert "MapInArrow" not in text


def test_latest_per_key_aggregates_before_the_shuffle(spark, data_dir):
    text = plan_text(market.latest_quote_per_symbol(spark, f"{data_dir}/sf0.001"))
    tree = text.split("\n\n")[0]
    # The final aggregate sits above the exchange and a partial one below it.
    assert tree.index("Aggregate") < tree.index("Exchange") < tree.rindex("Aggregate")
    tree = plan_text(ledger.apply_ops(spark.read.parquet(f"{data_dir}/sf0.001/ledger_ops.parquet"))).split("\n\n")[0]
    assert tree.index("Aggregate") < tree.rindex("Exchange") < tree.rindex("Aggregate")


def test_history_rows_join_by_page(spark, data_dir):
    _, chains, raw = history.history_raw(spark, f"{data_dir}/sf0.001")
    text = plan_text(raw)
    assert "MapInArrow" not in text     # the parse is staged once and read back
