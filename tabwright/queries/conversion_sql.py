"""DuckDB SQL equivalent of the baseline query in :mod:`.conversion`."""

from tabwright.queries.impressions_sql import CLEAN_IMPRESSIONS, DAY

BASELINE_LOSSES = f"""
    WITH train AS (
        SELECT item_id, (is_trade = 1)::INTEGER AS bought
        FROM ({CLEAN_IMPRESSIONS}) WHERE {DAY} < 24
    ),
    holdout AS (
        SELECT is_trade, (SELECT avg(bought) FROM train) AS overall_rate,
               coalesce(own_rate, (SELECT avg(bought) FROM train)) AS item_rate
        FROM impressions
        LEFT JOIN (SELECT item_id, avg(bought) AS own_rate FROM train GROUP BY ALL) USING (item_id)
        WHERE {DAY} >= 24 AND is_trade IN (0, 1)
    )
""" + " UNION ALL ".join(
    f"""
    SELECT '{rate}' AS predictor, count(*) AS holdout_rows, avg(p) AS mean_probability,
           avg(-ln(if(is_trade = 1, p, 1 - p))) AS log_loss
    FROM (
        SELECT is_trade, if({rate} IS NULL, NULL, least(greatest({rate}, 1e-15), 1 - 1e-15)) AS p
        FROM holdout
    )
    """ for rate in ("overall_rate", "item_rate")
)
