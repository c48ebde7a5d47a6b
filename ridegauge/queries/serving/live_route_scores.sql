-- uses: build_reliability_marts, latest_route_risk
SELECT route_id, reliability_score AS static_score, risk, window_end,
    coalesce(reliability_score, 0) * (1 - 0.2 * coalesce(risk, 0)) AS live_score
FROM build_reliability_marts FULL JOIN latest_route_risk USING (route_id)
