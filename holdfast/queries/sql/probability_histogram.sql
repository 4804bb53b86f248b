SELECT bin::INTEGER AS bin_index, bin / 20 AS lower_edge, (bin + 1) / 20 AS upper_edge, count(score) AS account_count
FROM range(20) bins (bin)
LEFT JOIN {{stream_current_risk}} ON score >= bin / 20 AND (score < (bin + 1) / 20 OR bin = 19)
GROUP BY bin
