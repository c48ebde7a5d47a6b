-- uses: window_risks
SELECT route_id, window_end, risk, if(unstable, 'unstable realtime predictions', NULL) AS explanation
FROM window_risks
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY window_end DESC, window_start DESC) = 1
