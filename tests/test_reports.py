"""Market price summaries against a direct computation with pandas."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from lodgeline.plans import reports
from lodgeline.session import load_table


def parse_price(text):
    if text is None:
        return None
    try:
        return Decimal(text.replace("$", "").replace(",", "")).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def test_market_monthly_prices(spark, odd_dir):
    pdf = load_table(spark, odd_dir, "listings").select("market", "id", "last_scraped", "price").toPandas()
    pdf["p"] = pdf["price"].map(parse_price)
    pdf["year"] = pdf["last_scraped"].dt.year
    pdf["month"] = pdf["last_scraped"].dt.month
    got = {(r.market, r.year, r.month): r for r in reports.market_monthly_prices(spark, odd_dir).collect()}
    groups = pdf.groupby(["market", "year", "month"], dropna=False)
    assert len(got) == groups.ngroups
    for (market, year, month), g in groups:
        key = (None if market != market else market,
               None if year != year else int(year), None if month != month else int(month))
        r = got[key]
        prices = [p for p in g["p"] if p is not None]
        assert r.n_rows == len(g) and r.n_listings == g["id"].nunique() and r.n_priced == len(prices)
        if prices:
            assert r.min_price == min(prices) and r.max_price == max(prices)
            assert abs(float(r.avg_price) - float(sum(prices)) / len(prices)) <= 0.006
            assert min(prices) <= r.median_price <= max(prices)
