SELECT DISTINCT row_id, received_at, coalesce(COLUMNS(* EXCLUDE (row_id, received_at)), 0)
FROM (SELECT * REPLACE (coalesce(mrr_change_ratio, 1) AS mrr_change_ratio,
                        coalesce(usage_trend_ratio, 1) AS usage_trend_ratio,
                        coalesce(feature_diversity_trend, 1) AS feature_diversity_trend,
                        coalesce(ticket_trend_ratio, 1) AS ticket_trend_ratio)
      FROM incoming_features)
